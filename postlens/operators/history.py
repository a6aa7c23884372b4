"""How posts change over time: versions of their landed rows, their scores, and how early scores compare with final ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.sql_fragments import BATCH_ROWS_CTE, SCORED_POSTS_CTES
from postlens.operators.posts import load_batches, scored_posts
from postlens.operators.ranking import ordered_rank
from postlens.operators.serving import SCORES_ENDPOINT, accepted_scores, first_posts, serving_view_ctes
from postlens.operators.virality import VIRALITY_CENTILE_SQL, centiles
from postlens.plans.store import TableStore, default_store_root
from postlens.session import materialise, prepare
from postlens.sources.tables import read_table

# ---------------------------------------------------------------- versions of a post

# In the order that decides which of several rows of one batch counts.
VERSION_FIELDS = ("additional_data", "url", "image_path", "extension", "source", "text")


def split_dated(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with an id and a batch time, the other rows with the ``reason`` for leaving them out)."""
    reason = F.when(F.col("id").isNull(), "null_id").when(F.col("batch_ts").isNull(), "no_batch_time")
    rows = batches.withColumn("reason", reason)
    return rows.filter(F.col("reason").isNull()).drop("reason"), rows.filter(F.col("reason").isNotNull())


def versions_of(batches: DataFrame) -> DataFrame:
    """Runs of equal rows of each post, in batch order, as numbered versions with the time that each was valid.

    The first aggregation leaves one row per post and batch, so a post's
    window holds as many rows as there are batches at most.
    """
    least = F.struct(*[part for name in VERSION_FIELDS for part in (F.col(name).isNull(), F.col(name).alias(name))])
    rows = batches.groupBy("id", "batch_ts").agg(F.min(least).alias("row")).select(
        "id", "batch_ts", F.struct(*[F.col(f"row.{name}") for name in VERSION_FIELDS]).alias("row"))
    by_time = Window.partitionBy("id").orderBy("batch_ts")
    starts = rows.withColumn("before", F.lag(F.struct("row")).over(by_time)).filter(
        F.col("before").isNull() | ~F.col("before.row").eqNullSafe(F.col("row")))
    return starts.select(
        "id", F.row_number().over(by_time).cast("int").alias("version"), F.col("batch_ts").alias("valid_from"),
        F.lead("batch_ts").over(by_time).alias("valid_to"),
        *[F.col(f"row.{name}").alias(name) for name in ("url", "image_path", "extension", "source", "text", "additional_data")])


def post_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The change history of every post, published as a table; rows left out are kept beside it with a reason."""
    dated, left_out = split_dated(load_batches(spark, folder))
    tables = TableStore(spark, default_store_root(spark, folder))
    tables.publish("post_versions_left_out", left_out)
    return tables.read("post_versions", tables.publish("post_versions", versions_of(dated)))


POST_VERSIONS_SQL = f"""WITH {BATCH_ROWS_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id, batch_ts ORDER BY additional_data NULLS LAST, url NULLS LAST, image_path NULLS LAST,
    extension NULLS LAST, source NULLS LAST, text NULLS LAST) AS place
  FROM batch_rows WHERE id IS NOT NULL AND batch_ts IS NOT NULL
),
marked AS (
  SELECT *, row(url, image_path, extension, source, text, additional_data) IS DISTINCT FROM
              lag(row(url, image_path, extension, source, text, additional_data)) OVER (PARTITION BY id ORDER BY batch_ts)
            OR lag(id) OVER (PARTITION BY id ORDER BY batch_ts) IS NULL AS starts
  FROM ranked WHERE place = 1
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, batch_ts AS valid_from, lead(batch_ts) OVER w AS valid_to,
       url, image_path, extension, source, text, additional_data
FROM marked WHERE starts WINDOW w AS (PARTITION BY id ORDER BY batch_ts)"""


# ---------------------------------------------------------------- scores of a post

def score_history_of(submissions: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Every accepted score of a stored post, numbered by arrival, with the centile before it.

    Posts come from ``submissions``, scores from both logs. Versions are
    positions in a global sort, so one post refreshed all the time is no burden.
    """
    columns = ["request_id", "received_at", "endpoint", "body"]
    log = submissions.select(*columns).unionByName(refreshes.withColumn("endpoint", F.lit(SCORES_ENDPOINT)).select(*columns))
    posts, _ = first_posts(submissions)
    scores = accepted_scores(log, posts)
    numbered = materialise(ordered_rank(scores, ["meme_id"], ["received_at", "request_id"], "version"))
    before = numbered.select("meme_id", (F.col("version") + 1).alias("version"), F.col("upvotes_centile").alias("previous_centile"))
    return numbered.join(before, ["meme_id", "version"], "left").select(
        "request_id", "meme_id", "received_at", F.col("version").cast("int"), "upvotes", "upvotes_centile", "previous_centile")


def post_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each stored post's score and centile moved between refreshes."""
    spark = prepare(spark)
    return score_history_of(read_table(spark, folder, "api_submissions"), read_table(spark, folder, "score_refreshes"))


_BOTH_LOGS = """both_logs AS (
  SELECT request_id, received_at, endpoint, body FROM api_submissions
  UNION ALL SELECT request_id, received_at, 'memes_scores', body FROM score_refreshes
)"""

POST_SCORE_HISTORY_SQL = f"""WITH {_BOTH_LOGS}, {serving_view_ctes('both_logs')}
SELECT request_id, f_id AS meme_id, received_at, CAST(rn AS INTEGER) AS version, CAST(f_upvotes AS BIGINT) AS upvotes,
       CAST(f_centile AS DOUBLE) AS upvotes_centile,
       lag(CAST(f_centile AS DOUBLE)) OVER (PARTITION BY f_id ORDER BY received_at, request_id) AS previous_centile
FROM child_rank WHERE endpoint = 'memes_scores'"""


# ---------------------------------------------------------------- centiles on arrival

def counts_below_earlier(posts: DataFrame, levels: int) -> DataFrame:
    """Per (source, place, upvotes): posts of earlier places with a lower score, ``below``, and all posts of earlier places, ``earlier``.

    ``place`` numbers the batches from 0, below ``2 ** levels``. The places
    before a batch are split into blocks of doubling length, one for each bit
    set in its place. Each score joins the blocks that it can count for, and a
    running sum over a block's distinct scores counts those below. So nothing
    is compared with everything before it.
    """
    cells = posts.groupBy("source", "place", "upvotes").agg(F.count(F.lit(1)).alias("n"))
    leveled = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    block = F.expr("shiftright(place, level)")
    # An even block is counted by the odd one after it.
    shared = leveled.select(
        "source", "level", (block - block % 2).alias("block"), "upvotes", "place", (block % 2 == 1).alias("asks"), "n")
    sums = shared.groupBy("source", "level", "block", "upvotes").agg(F.sum(F.when(~F.col("asks"), F.col("n")).otherwise(0)).alias("n"))
    in_block = Window.partitionBy("source", "level", "block")
    running = sums.select(
        "source", "level", "block", "upvotes", F.sum("n").over(in_block).alias("earlier"),
        F.coalesce(F.sum("n").over(in_block.orderBy("upvotes").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("below"))
    asked = shared.filter("asks").join(running, ["source", "level", "block", "upvotes"])
    return asked.groupBy("source", "place", "upvotes").agg(F.sum("below").alias("below"), F.sum("earlier").alias("earlier"))


def backtest(scored: DataFrame) -> DataFrame:
    """Each eligible post's centile among the posts of earlier batches, beside its final one.

    A batch without a time counts as the earliest.
    """
    final = materialise(centiles(scored, extra=["batch_ts"]))
    # One row per batch.
    batches = final.select("batch_ts").distinct().withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_first("batch_ts"))) - 1)
    batches = materialise(batches)
    levels = max(batches.count() - 1, 1).bit_length()
    posts = final.join(batches, final["batch_ts"].eqNullSafe(batches["batch_ts"])).drop(batches["batch_ts"])
    placed = posts.join(counts_below_earlier(posts, levels), ["source", "place", "upvotes"], "left")
    return placed.select(
        "id", "source", "batch_ts", "upvotes", F.when(F.col("earlier") > 0, F.col("below") / F.col("earlier")).alias("arrival_centile"),
        F.col("upvotes_centile").alias("final_centile"))


def centile_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly scoring replayed over all history: each post's centile on arrival and in the end."""
    return backtest(scored_posts(spark, folder))


CENTILE_BACKTEST_SQL = f"""WITH {SCORED_POSTS_CTES},
final AS ({VIRALITY_CENTILE_SQL}),
eligible AS (SELECT id, source, score, coalesce(batch_ts, TIMESTAMP '0001-01-01') AS at, batch_ts FROM scored WHERE eligible),
early AS (
  SELECT p.id, count(e.id) AS earlier, count(e.id) FILTER (WHERE e.score < p.score) AS below
  FROM eligible p LEFT JOIN eligible e ON e.source = p.source AND e.at < p.at GROUP BY p.id
)
SELECT p.id, p.source, p.batch_ts, f.upvotes, CASE WHEN earlier > 0 THEN below / CAST(earlier AS DOUBLE) END AS arrival_centile,
       f.upvotes_centile AS final_centile
FROM eligible p JOIN early USING (id) JOIN final f USING (id)"""
