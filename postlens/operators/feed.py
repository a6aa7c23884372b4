"""The front page feed, its filter facets and the post-detail score chart.

``feed_pages`` answers a whole log of feed requests at once.  Each post is
expanded to the four filter classes it belongs to (its cluster and source,
either one alone, or no filter).  Best and worst requests use one centile
ranking per class, since a centile threshold only cuts a prefix or suffix
of that order.  Newest and oldest requests use one time ranking per class, cut
into blocks; only the blocks that hold a requested page are ranked for its
threshold.  Requests then pick their page with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators.ranking import ordered_rank
from postlens.operators.serving import SERVING_VIEW_CTES, ServingStore
from postlens.session import prepare
from postlens.sources.tables import read_table

PAGE_SIZE = 15
# Posts in a block of a class's time order: few enough for one task to rank, many enough to keep the blocks few.
BLOCK_POSTS = 4096

# Sort parameter values of the feed; anything else (or none) means newest first.
SORT_NEWEST = "-meme_datetime"
SORT_OLDEST = "meme_datetime"
SORT_BEST = "-memesupvotesstatistics__upvotes_centile"
SORT_WORST = "memesupvotesstatistics__upvotes_centile"

# Histogram bins per source for the post-detail chart: (bins, log-spaced).
HISTOGRAM_BINS = {"reddit": (50, True), "twitter": (10, True), "imgur": (20, True), "memedroid": (25, False)}


def facets_of(store: ServingStore) -> DataFrame:
    clusters = store.clusters.select(F.lit("cluster").alias("kind"), F.col("cluster").alias("value"))
    sources = store.sources.select(F.lit("source").alias("kind"), F.col("name").alias("value"))
    return clusters.unionByName(sources).distinct()


def feed_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cluster names and source names offered as feed filters."""
    return facets_of(ServingStore.read(spark, folder))


FEED_FACETS_SQL = f"""WITH {SERVING_VIEW_CTES}
SELECT DISTINCT 'cluster' AS kind, f_cluster AS value FROM child_rank WHERE endpoint = 'memes_clusters' AND rn = 1
UNION SELECT DISTINCT 'source', name FROM sources"""


def _sort_key(sort: Column) -> Column:
    return (F.when(sort == SORT_OLDEST, F.lit("oldest"))
            .when(sort == SORT_BEST, F.lit("best"))
            .when(sort == SORT_WORST, F.lit("worst"))
            .otherwise(F.lit("newest")))


def _threshold(min_vf: Column) -> Column:
    value = min_vf.try_cast("double")
    return F.when((value >= 0) & (value <= 100), value / 100.0).otherwise(F.lit(0.0))


def normalise_requests(requests: DataFrame, view: DataFrame, sources: DataFrame) -> DataFrame:
    """Index requests with their effective filters: (request_id, cat_key, src_key, thr, sort_key, page)."""
    index = requests.filter(F.col("view") == "index")
    clusters = view.select(F.col("cluster").alias("_c")).filter(F.col("_c").isNotNull()).distinct()
    names = sources.select(F.col("name").alias("_s")).distinct()
    with_cat = index.join(clusters, index["category"] == clusters["_c"], "left")
    with_src = with_cat.join(names, with_cat["source"] == names["_s"], "left")
    return with_src.select(
        "request_id", F.col("_c").alias("cat_key"), F.col("_s").alias("src_key"),
        _threshold(F.col("min_vf")).alias("thr"), _sort_key(F.col("sort")).alias("sort_key"), "page")


def _order_for(sort_key: str) -> list[Column]:
    if sort_key == "oldest":
        return [F.col("meme_datetime").asc_nulls_first(), F.col("meme_id").asc()]
    if sort_key == "best":
        return [F.col("upvotes_centile").desc_nulls_last(), F.col("meme_id").asc()]
    if sort_key == "worst":
        return [F.col("upvotes_centile").asc_nulls_first(), F.col("meme_id").asc()]
    return [F.col("meme_datetime").desc_nulls_last(), F.col("meme_id").asc()]


def _class_variants(view: DataFrame) -> DataFrame:
    """Scored posts under each filter class they belong to: (cluster, source), (any, source),
    (cluster, any) and (any, any); ``class_key`` names the class."""
    scored = view.filter(F.col("upvotes_centile").isNotNull()).select(
        "meme_id", "meme_datetime", "upvotes_centile", "cluster", "source")
    none = F.lit(None).cast("string")
    variants = scored.select("*", F.explode(F.array(
        F.struct(F.col("cluster").alias("k_cat"), F.col("source").alias("k_src")),
        F.struct(none.alias("k_cat"), F.col("source").alias("k_src")),
        F.struct(F.col("cluster").alias("k_cat"), none.alias("k_src")),
        F.struct(none.alias("k_cat"), none.alias("k_src")),
    )).alias("k")).select("meme_id", "meme_datetime", "upvotes_centile", "k.k_cat", "k.k_src")
    return variants.dropDuplicates(["meme_id", "k_cat", "k_src"]).withColumn("class_key", _class_key("k_cat", "k_src"))


def _class_key(cat: str, src: str) -> Column:
    return F.to_json(F.struct(F.col(cat).alias("c"), F.col(src).alias("s")))


def _page_choice(num_pages: Column) -> Column:
    """The page shown: an integer in [1, num_pages] as is, other integers the last page, anything else page 1."""
    page_text = F.col("page")
    as_int = page_text.try_cast("bigint")
    return (F.when(~F.coalesce(page_text.rlike(r"^[+-]?[0-9]+\z"), F.lit(False)), F.lit(1))
            .when(as_int.isNotNull() & (as_int >= 1) & (as_int <= num_pages), as_int)
            .otherwise(num_pages)).cast("int")


def _num_pages(matches: Column, page_size: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(F.coalesce(matches, F.lit(0)) / page_size)).cast("int")


def _threshold_counts(posts: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, thr, matches = the group's posts with centile >= thr, below = its posts under thr).

    An as-of lookup over distinct (group, centile) values: threshold rows
    enter with weight 0 after the posts of an equal centile, and a running
    sum from the top centile down counts the posts at or above each one.
    """
    values = posts.groupBy(*keys, F.col("upvotes_centile").alias("v")).agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("kind", F.lit(0))
    asked = wanted.select(*keys, F.col("thr").alias("v")).distinct() \
        .withColumn("n", F.lit(0).cast("bigint")).withColumn("kind", F.lit(1))
    w = Window.partitionBy(*keys).orderBy(F.col("v").desc(), F.col("kind").asc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    summed = values.unionByName(asked).select(
        *keys, "v", "kind", F.sum("n").over(w).alias("ge"), F.sum("n").over(Window.partitionBy(*keys)).alias("total"))
    return summed.filter(F.col("kind") == 1).select(
        *keys, F.col("v").alias("thr"), F.col("ge").alias("matches"), (F.col("total") - F.col("ge")).alias("below"))


def _centile_pages(reqs: DataFrame, variants: DataFrame, counts: DataFrame, page_size: int) -> DataFrame:
    """Pages of best and worst requests from one centile ranking per class.

    With the best order (centile desc, id) a threshold keeps a prefix, so a
    post's position is its class rank.  The worst order (centile asc, id) is
    derived from the same rank and two per-centile counts; a threshold drops
    the ``below`` posts in front, so a page spans at most two blocks of the
    worst ranks and joins on (class, block).
    """
    wanted = reqs.filter(F.col("sort_key").isin("best", "worst"))
    classes = wanted.select("class_key").distinct()
    members = variants.join(classes, "class_key", "left_semi")
    ranked = ordered_rank(members, ["class_key"], [F.col("upvotes_centile").desc(), F.col("meme_id").asc()], "r_best")
    per_value = members.groupBy("class_key", F.col("upvotes_centile")).agg(F.count(F.lit(1)).alias("n_eq"))
    w_above = Window.partitionBy("class_key").orderBy(F.col("upvotes_centile").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_value = per_value.select(
        "class_key", "upvotes_centile", "n_eq",
        F.coalesce(F.sum("n_eq").over(w_above), F.lit(0)).alias("gt"),
        F.sum("n_eq").over(Window.partitionBy("class_key")).alias("total"))
    ranked = ranked.join(per_value, ["class_key", "upvotes_centile"]).withColumn(
        "r_worst", F.col("r_best") - F.col("gt") + (F.col("total") - F.col("gt") - F.col("n_eq")))
    chosen = wanted.join(counts, ["class_key", "thr"], "left").withColumn(
        "num_pages", _num_pages(F.col("matches"), page_size))
    chosen = chosen.withColumn("page", _page_choice(F.col("num_pages"))).select(
        "request_id", "class_key", "sort_key", "num_pages", "page",
        F.coalesce("matches", F.lit(0)).alias("matches"), F.coalesce("below", F.lit(0)).alias("below"))
    # First and last rank of the page in the sort's own rank space.
    offset = F.when(F.col("sort_key") == "worst", F.col("below")).otherwise(F.lit(0))
    first = offset + (F.col("page") - 1) * page_size + 1
    last = offset + F.least(F.col("page") * page_size, F.col("matches"))
    spans = chosen.select("*", first.alias("_lo"), last.alias("_hi")).filter(F.col("_hi") >= F.col("_lo")) \
        .withColumn("_block", F.explode(F.array_distinct(F.array(
            F.floor((F.col("_lo") - 1) / page_size), F.floor((F.col("_hi") - 1) / page_size)))))
    blocks = ranked.select(
        "class_key", "meme_id", "r_best", "r_worst",
        F.floor((F.col("r_best") - 1) / page_size).alias("_b_best"),
        F.floor((F.col("r_worst") - 1) / page_size).alias("_b_worst"))
    best = spans.filter(F.col("sort_key") == "best").join(
        blocks.withColumnRenamed("_b_best", "_block").withColumnRenamed("r_best", "_r").drop("_b_worst", "r_worst"),
        ["class_key", "_block"])
    worst = spans.filter(F.col("sort_key") == "worst").join(
        blocks.withColumnRenamed("_b_worst", "_block").withColumnRenamed("r_worst", "_r").drop("_b_best", "r_best"),
        ["class_key", "_block"])
    shown = best.unionByName(worst).filter((F.col("_r") >= F.col("_lo")) & (F.col("_r") <= F.col("_hi")))
    return shown.select("request_id", "page", "num_pages",
                        (F.col("_r") - F.col("_lo") + 1).cast("int").alias("position"), "meme_id")


def _time_pages(reqs: DataFrame, variants: DataFrame, counts: DataFrame, page_size: int, block_posts: int) -> DataFrame:
    """Pages of newest and oldest requests from one time ranking per class and direction.

    The ranking is cut into blocks of ``block_posts``.  Counting each block's
    posts at or above the requested thresholds tells which blocks hold a
    page, and only those are ranked again for that threshold.
    """
    order = ["class_key", "sort_key"]
    combo = [*order, "thr"]
    wanted = reqs.filter(F.col("sort_key").isin("newest", "oldest"))
    combos = wanted.select(*combo).distinct()
    micros = F.unix_micros("meme_datetime")
    members = variants.select("class_key", "meme_id", "meme_datetime", "upvotes_centile").join(combos.select(*order).distinct(), "class_key") \
        .withColumn("_v", F.when(F.col("sort_key") == "oldest", micros).otherwise(-micros)).drop("meme_datetime")
    ranked = ordered_rank(members, order, ["_v", "meme_id"], "_r") \
        .withColumn("block", F.floor((F.col("_r") - 1) / block_posts))
    asked = ranked.select(*order, "block").distinct().join(combos, order)
    earlier = Window.partitionBy(*combo).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = _threshold_counts(ranked, asked, [*order, "block"]).filter(F.col("matches") > 0) \
        .withColumn("before", F.coalesce(F.sum("matches").over(earlier), F.lit(0)))

    chosen = wanted.join(counts, ["class_key", "thr"], "left").withColumn("num_pages", _num_pages(F.col("matches"), page_size))
    chosen = chosen.withColumn("page", _page_choice(F.col("num_pages"))).select("request_id", *combo, "num_pages", "page")
    # Pages and blocks meet on stretches of ``block_posts`` positions; a page or block lies in one or two of them.
    first, last = (F.col("page") - 1) * page_size, F.col("page") * page_size - 1
    pages = chosen.select(*combo, "page").distinct().select(*combo, first.alias("first"), last.alias("last"))
    pages = pages.withColumn("stretch", _stretches("first", "last", block_posts))
    held = blocks.withColumn("until", F.col("before") + F.col("matches") - 1) \
        .withColumn("stretch", _stretches("before", "until", block_posts))
    needed = held.join(pages, [*combo, "stretch"]) \
        .filter((F.col("before") <= F.col("last")) & (F.col("until") >= F.col("first"))) \
        .select(*combo, "block", "before").distinct()

    within = Window.partitionBy(*combo, "block").orderBy("_r")
    shown = ranked.join(needed, [*order, "block"]).filter(F.col("upvotes_centile") >= F.col("thr")) \
        .withColumn("_at", F.col("before") + F.row_number().over(within) - 1) \
        .select(*combo, "meme_id", "_at", F.floor(F.col("_at") / page_size + 1).cast("int").alias("page"))
    return chosen.join(shown, [*combo, "page"]).select(
        "request_id", "page", "num_pages", (F.col("_at") % page_size + 1).cast("int").alias("position"), "meme_id")


def _stretches(first: str, last: str, length: int) -> Column:
    """One row per stretch of ``length`` positions that the range from ``first`` to ``last`` touches."""
    return F.explode(F.sequence(F.floor(F.col(first) / length), F.floor(F.col(last) / length)))


def pages_of(requests: DataFrame, view: DataFrame, sources: DataFrame, page_size: int = PAGE_SIZE,
             block_posts: int = BLOCK_POSTS) -> DataFrame:
    """The page of posts each index request shows.

    Each filter class is ranked once by centile and once per time direction,
    whatever the number of thresholds.  Every step is a join, an aggregation
    or a scalable rank; no request or class is handled in one task.
    """
    reqs = normalise_requests(requests, view, sources).withColumn("class_key", _class_key("cat_key", "src_key"))
    variants = _class_variants(view)
    counts = _threshold_counts(variants.join(reqs.select("class_key").distinct(), "class_key", "left_semi"), reqs, ["class_key"])
    return _centile_pages(reqs, variants, counts, page_size).unionByName(
        _time_pages(reqs, variants, counts, page_size, block_posts))


def feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed request answered with its filtered, sorted page of 15 posts."""
    store = ServingStore.read(spark, folder)
    requests = read_table(prepare(spark), folder, "web_requests")
    return pages_of(requests, store.view(), store.sources)


FEED_PAGES_SQL = f"""WITH {SERVING_VIEW_CTES},
reqs AS (
  SELECT r.request_id,
         CASE WHEN r.category IN (SELECT cluster FROM view WHERE cluster IS NOT NULL) THEN r.category END AS cat_key,
         CASE WHEN r.source IN (SELECT name FROM sources) THEN r.source END AS src_key,
         CASE WHEN TRY_CAST(r.min_vf AS DOUBLE) BETWEEN 0 AND 100 THEN TRY_CAST(r.min_vf AS DOUBLE) / 100 ELSE 0 END AS thr,
         CASE r.sort WHEN 'meme_datetime' THEN 'oldest' WHEN '-memesupvotesstatistics__upvotes_centile' THEN 'best'
                     WHEN 'memesupvotesstatistics__upvotes_centile' THEN 'worst' ELSE 'newest' END AS sort_key,
         r.page
  FROM web_requests r WHERE r.view = 'index'
),
matches AS (
  SELECT q.request_id, q.sort_key, q.page, v.meme_id,
         row_number() OVER (PARTITION BY q.request_id ORDER BY
           CASE WHEN q.sort_key = 'oldest' THEN epoch_us(v.meme_datetime)
                WHEN q.sort_key = 'newest' THEN -epoch_us(v.meme_datetime)
                WHEN q.sort_key = 'best' THEN -v.upvotes_centile ELSE v.upvotes_centile END, v.meme_id) AS pos,
         count(*) OVER (PARTITION BY q.request_id) AS n
  FROM reqs q JOIN view v ON v.upvotes_centile IS NOT NULL AND v.upvotes_centile >= q.thr
       AND (q.cat_key IS NULL OR v.cluster = q.cat_key) AND (q.src_key IS NULL OR v.source = q.src_key)
),
pages AS (
  SELECT q.request_id, q.page AS page_text,
         greatest(1, CAST(ceil(coalesce(max(m.n), 0) / 15) AS INTEGER)) AS num_pages
  FROM reqs q LEFT JOIN matches m USING (request_id) GROUP BY q.request_id, q.page
),
chosen AS (
  SELECT request_id, num_pages,
         CAST(CASE WHEN NOT coalesce(regexp_full_match(page_text, '[+-]?[0-9]+'), false) THEN 1
              WHEN TRY_CAST(page_text AS BIGINT) BETWEEN 1 AND num_pages THEN TRY_CAST(page_text AS BIGINT)
              ELSE num_pages END AS INTEGER) AS page
  FROM pages
)
SELECT c.request_id, c.page, c.num_pages, CAST(m.pos - (c.page - 1) * 15 AS INTEGER) AS position, m.meme_id
FROM chosen c JOIN matches m ON m.request_id = c.request_id AND m.pos > (c.page - 1) * 15 AND m.pos <= c.page * 15"""


# ---------------------------------------------------------------- histograms

def _bin_specs(spark: SparkSession) -> DataFrame:
    """One row per binned source (a fixed four-row table)."""
    return spark.createDataFrame([(s, n, log) for s, (n, log) in HISTOGRAM_BINS.items()],
                                 "source string, bins int, log boolean")


def _scale(value: Column, log: Column) -> Column:
    return F.when(log, F.when(value > 0, F.ln(value))).otherwise(value.cast("double"))


def bin_of(v: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """``min(bins, floor(bins * (v - lo) / (hi - lo)) + 1)``, or 1 when ``lo == hi``."""
    raw = F.floor(bins * (v - lo) / (hi - lo)) + 1
    return F.when(v.isNull(), F.lit(None)).when(hi == lo, F.lit(1)).otherwise(F.least(bins.cast("bigint"), raw)) \
        .cast("int")


def histogram_stats(view: DataFrame) -> DataFrame:
    """Per binned source: bins, scale and the scaled minimum and maximum (at most four rows)."""
    specs = F.broadcast(_bin_specs(view.sparkSession))
    scored = view.filter(F.col("upvotes").isNotNull()).join(specs, "source")
    scaled = scored.withColumn("_v", _scale(F.col("upvotes"), F.col("log"))).filter(F.col("_v").isNotNull())
    return scaled.groupBy("source", "bins", "log").agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))


def histogram_of(view: DataFrame) -> DataFrame:
    stats = histogram_stats(view)
    scaled = view.filter(F.col("upvotes").isNotNull()).join(F.broadcast(stats), "source") \
        .withColumn("_v", _scale(F.col("upvotes"), F.col("log"))).filter(F.col("_v").isNotNull())
    counts = scaled.groupBy("source", bin_of(F.col("_v"), F.col("lo"), F.col("hi"), F.col("bins")).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("count"))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    edges = stats.select("source", "log", "lo", "bins", width.alias("_w"),
                         F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    low = F.col("lo") + (F.col("bin") - 1) * F.col("_w")
    high = F.col("lo") + F.col("bin") * F.col("_w")
    edges = edges.select("source", "bin",
                         F.when(F.col("log"), F.exp(low)).otherwise(low).alias("lower"),
                         F.when(F.col("log"), F.exp(high)).otherwise(high).alias("upper"))
    return (edges.join(counts, ["source", "bin"], "left")
            .select("source", F.col("bin").cast("int"), "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source score histograms (log bins for reddit, twitter, imgur; linear for memedroid)."""
    return histogram_of(ServingStore.read(spark, folder).view())


_SQL_HISTOGRAM = """
specs AS (SELECT * FROM (VALUES ('reddit', 50, true), ('twitter', 10, true), ('imgur', 20, true), ('memedroid', 25, false)) t(source, bins, log)),
scaled AS (
  SELECT v.meme_id, v.source, s.bins, s.log,
         CASE WHEN s.log THEN CASE WHEN v.upvotes > 0 THEN ln(v.upvotes) END ELSE CAST(v.upvotes AS DOUBLE) END AS x
  FROM view v JOIN specs s USING (source) WHERE v.upvotes IS NOT NULL
),
stats AS (SELECT source, bins, log, min(x) AS lo, max(x) AS hi FROM scaled WHERE x IS NOT NULL GROUP BY 1, 2, 3),
binned AS (
  SELECT s.meme_id, s.source,
         CAST(CASE WHEN t.hi = t.lo THEN 1 ELSE least(t.bins, floor(t.bins * (s.x - t.lo) / (t.hi - t.lo)) + 1) END AS INTEGER) AS bin
  FROM scaled s JOIN stats t USING (source) WHERE s.x IS NOT NULL
),
edges AS (
  SELECT source, CAST(b AS INTEGER) AS bin,
         CASE WHEN log THEN exp(lo + (b - 1) * (hi - lo) / bins) ELSE lo + (b - 1) * (hi - lo) / bins END AS lower,
         CASE WHEN log THEN exp(lo + b * (hi - lo) / bins) ELSE lo + b * (hi - lo) / bins END AS upper
  FROM stats, range(1, bins + 1) r(b)
),
histogram AS (
  SELECT e.source, e.bin, e.lower, e.upper, CAST(count(b.meme_id) AS BIGINT) AS count
  FROM edges e LEFT JOIN binned b ON b.source = e.source AND b.bin = e.bin GROUP BY 1, 2, 3, 4
)"""

SCORE_HISTOGRAM_SQL = f"""WITH {SERVING_VIEW_CTES},{_SQL_HISTOGRAM}
SELECT source, bin, lower, upper, count FROM histogram"""


def detail_context_of(requests: DataFrame, view: DataFrame) -> DataFrame:
    """Per detail request: its post's source histogram with the post's bin flagged.

    The histogram table has at most 105 rows (four sources), so it is
    broadcast to the requests.
    """
    stats = histogram_stats(view)
    hist = histogram_of(view)
    details = requests.filter(F.col("view") == "detail").select("request_id", "meme_id")
    posts = view.filter(F.col("upvotes").isNotNull()).select("meme_id", "source", "upvotes")
    located = details.join(posts, "meme_id").join(F.broadcast(stats), "source") \
        .withColumn("_v", _scale(F.col("upvotes"), F.col("log"))).filter(F.col("_v").isNotNull()) \
        .select("request_id", "source", bin_of(F.col("_v"), F.col("lo"), F.col("hi"), F.col("bins")).alias("_post_bin"))
    return located.join(F.broadcast(hist), "source").select(
        "request_id", "bin", "lower", "upper", "count", (F.col("bin") == F.col("_post_bin")).alias("is_post_bin"))


def post_detail_context(spark: SparkSession, folder: str) -> DataFrame:
    """For each post-detail request, the source histogram with the post's bin flagged."""
    store = ServingStore.read(spark, folder)
    requests = read_table(prepare(spark), folder, "web_requests")
    return detail_context_of(requests, store.view())


POST_DETAIL_CONTEXT_SQL = f"""WITH {SERVING_VIEW_CTES},{_SQL_HISTOGRAM}
SELECT r.request_id, h.bin, h.lower, h.upper, h.count, h.bin = b.bin AS is_post_bin
FROM web_requests r JOIN binned b ON b.meme_id = r.meme_id JOIN histogram h ON h.source = b.source
WHERE r.view = 'detail'"""

