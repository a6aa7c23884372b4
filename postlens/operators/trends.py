"""What travels, rises and goes missing: captions across sources, tags over weeks, tags lent by equal captions, gaps in collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import payload as P
from postlens.functions.sql_fragments import SCORED_POSTS_CTES
from postlens.operators.posts import scored_posts
from postlens.operators.tags import SQL_TAG_LISTS
from postlens.session import materialise


def known_posts(scored: DataFrame) -> DataFrame:
    """Posts of the four sources."""
    return scored.filter(F.col("source").isin(*P.SOURCES))


def caption_of(text: Column) -> Column:
    """A text in lower case with single blanks; null if nothing is left."""
    caption = F.trim(F.regexp_replace(F.lower(text), r"[ \t\n\r]+", " "))
    return F.when(caption != "", caption)


def own_tags() -> Column:
    """A post's distinct normalised tags (needs ``with_payloads``); an empty list if it has none."""
    tags = F.transform(P.tag_list_with_imgur_column(), P.normalise_tag)
    return F.coalesce(F.array_distinct(F.filter(tags, lambda t: t != "")), F.array().cast("array<string>"))


_SQL_CAPTION = "nullif(trim(regexp_replace(lower(text), '[ \\t\\n\\r]+', ' ', 'g'), ' '), '')"
_SQL_KNOWN = "source IN ('reddit', 'twitter', 'imgur', 'memedroid')"
# Each post's distinct normalised tags, one row each.
_SQL_OWN_TAGS = f"""own_tags AS (
  SELECT DISTINCT id, tag FROM (
    SELECT id, regexp_replace(lower(raw), '[^a-z0-9]', '', 'g') AS tag FROM (SELECT id, unnest({SQL_TAG_LISTS}) AS raw FROM scored WHERE {_SQL_KNOWN})
  ) WHERE tag <> ''
)"""


# ---------------------------------------------------------------- captions

def spread_of(posts: DataFrame) -> DataFrame:
    """Per caption seen in two sources or more, each source's first post and how long after the first source it came."""
    rows = posts.filter(F.col("event_ts").isNotNull()).select("id", "source", "event_ts", caption_of(F.col("text")).alias("caption"))
    first = rows.filter(F.col("caption").isNotNull()).groupBy("caption", "source").agg(
        F.count(F.lit(1)).alias("posts"), F.min(F.struct("event_ts", "id")).alias("first"))
    # A caption has one row per source from here on.
    of_caption = Window.partitionBy("caption")
    placed = first.select(
        "caption", "source", "posts", F.col("first.id").alias("first_id"), F.col("first.event_ts").alias("first_ts"),
        F.row_number().over(of_caption.orderBy("first.event_ts", "source")).cast("int").alias("arrival"),
        F.count(F.lit(1)).over(of_caption).alias("sources"), F.min("first.event_ts").over(of_caption).alias("start"))
    lag = F.unix_seconds("first_ts") - F.unix_seconds("start")
    return placed.filter(F.col("sources") > 1).withColumn("lag_seconds", lag).drop("sources", "start")


def caption_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Where each shared caption appeared first, and when the other sources followed."""
    return spread_of(known_posts(scored_posts(spark, folder)))


CAPTION_SPREAD_SQL = f"""WITH {SCORED_POSTS_CTES},
captioned AS (SELECT id, source, event_ts, {_SQL_CAPTION} AS caption FROM scored WHERE event_ts IS NOT NULL AND {_SQL_KNOWN}),
firsts AS (
  SELECT caption, source, count(*) AS posts, min(row(event_ts, id)) AS f FROM captioned WHERE caption IS NOT NULL GROUP BY caption, source
),
placed AS (
  SELECT caption, source, posts, f[2] AS first_id, f[1] AS first_ts,
         row_number() OVER (PARTITION BY caption ORDER BY f[1], source) AS arrival,
         count(*) OVER (PARTITION BY caption) AS sources, min(f[1]) OVER (PARTITION BY caption) AS start
  FROM firsts
)
SELECT caption, source, posts, first_id, first_ts, CAST(arrival AS INTEGER) AS arrival,
       CAST(epoch(first_ts) - epoch(start) AS BIGINT) AS lag_seconds
FROM placed WHERE sources > 1"""


def lent_tags(posts: DataFrame) -> DataFrame:
    """For posts without tags, the tags of the posts that have the same caption, with the share of those that carry each."""
    rows = materialise(P.with_payloads(posts).select("id", "source", caption_of(F.col("text")).alias("caption"), own_tags().alias("tags"))
                       .filter(F.col("caption").isNotNull()))
    tagged = rows.filter(F.size("tags") > 0)
    totals = tagged.groupBy("caption").agg(F.count(F.lit(1)).alias("tagged"))
    lent = tagged.select("caption", F.explode("tags").alias("tag")).groupBy("caption", "tag").agg(F.count(F.lit(1)).alias("posts"))
    offers = lent.join(totals, "caption").select("caption", "tag", "posts", (F.col("posts") / F.col("tagged")).alias("share"))
    return rows.filter(F.size("tags") == 0).join(offers, "caption").select("id", "source", "tag", "posts", "share")


def borrowed_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags for untagged posts, such as all of reddit's, from posts with the same caption."""
    return lent_tags(known_posts(scored_posts(spark, folder)))


BORROWED_TAGS_SQL = f"""WITH {SCORED_POSTS_CTES}, {_SQL_OWN_TAGS},
captioned AS (SELECT id, source, {_SQL_CAPTION} AS caption FROM scored WHERE {_SQL_KNOWN}),
tagged AS (SELECT caption, count(*) AS tagged FROM captioned WHERE id IN (SELECT id FROM own_tags) GROUP BY caption),
offers AS (SELECT caption, tag, count(*) AS posts FROM captioned JOIN own_tags USING (id) GROUP BY caption, tag)
SELECT id, source, tag, posts, posts / CAST(tagged AS DOUBLE) AS share
FROM captioned JOIN offers USING (caption) JOIN tagged USING (caption)
WHERE id NOT IN (SELECT id FROM own_tags)"""


# ---------------------------------------------------------------- tags

def weekly_shares(posts: DataFrame) -> DataFrame:
    """Per week and tag: posts, their share of the week's tagged posts and the tag's share in the calendar week before."""
    rows = P.with_payloads(posts.filter(F.col("event_ts").isNotNull())).select(
        F.to_date(F.date_trunc("week", "event_ts")).alias("week"), own_tags().alias("tags")).filter(F.size("tags") > 0)
    # One pass counts both: each post adds a null tag, whose count is the number of tagged posts.
    counted = rows.select("week", F.explode(F.concat("tags", F.array(F.lit(None).cast("string")))).alias("tag")) \
        .groupBy("week", "tag").agg(F.count(F.lit(1)).alias("posts"))
    counted = materialise(counted)
    totals = counted.filter(F.col("tag").isNull()).select("week", F.col("posts").alias("tagged"))
    shares = counted.filter(F.col("tag").isNotNull()).join(totals, "week").select(
        "week", "tag", "posts", (F.col("posts") / F.col("tagged")).alias("share"))
    before = shares.select(F.date_add("week", 7).alias("week"), "tag", F.col("share").alias("previous_share"))
    return shares.join(before, ["week", "tag"], "left").fillna(0.0, ["previous_share"])


def tag_trends(spark: SparkSession, folder: str) -> DataFrame:
    """How each tag's share of the tagged posts moves from week to week."""
    return weekly_shares(known_posts(scored_posts(spark, folder)))


TAG_TRENDS_SQL = f"""WITH {SCORED_POSTS_CTES}, {_SQL_OWN_TAGS},
dated AS (SELECT id, tag, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM own_tags JOIN scored USING (id) WHERE event_ts IS NOT NULL),
totals AS (SELECT week, count(DISTINCT id) AS tagged FROM dated GROUP BY week),
shares AS (SELECT week, tag, count(*) AS posts, count(*) / CAST(any_value(tagged) AS DOUBLE) AS share FROM dated JOIN totals USING (week) GROUP BY week, tag)
SELECT s.week, s.tag, s.posts, s.share, coalesce(b.share, 0) AS previous_share
FROM shares s LEFT JOIN shares b ON b.tag = s.tag AND b.week = s.week - 7"""


# ---------------------------------------------------------------- gaps

def gaps_of(posts: DataFrame) -> DataFrame:
    """Longest runs of whole hours without a post of a source, between the first and the last hour with any post.

    Only distinct hours are ordered. One hour is added before and one after the
    period for every source, so gaps at its ends, and a source without any
    post, need no special case.
    """
    hours = materialise(posts.filter(F.col("event_ts").isNotNull())
                        .select("source", (F.unix_seconds(F.date_trunc("hour", "event_ts")) / 3600).cast("long").alias("hour")).distinct())
    ends = hours.agg((F.min("hour") - 1).alias("first"), (F.max("hour") + 1).alias("last")).filter(F.col("first").isNotNull())
    edges = (ends.withColumn("source", F.explode(F.array(*map(F.lit, P.SOURCES))))
             .select("source", F.explode(F.array("first", "last")).alias("hour")))
    following = F.lead("hour").over(Window.partitionBy("source").orderBy("hour"))
    steps = hours.unionByName(edges).withColumn("next", following).withColumn("hours", F.col("next") - F.col("hour") - 1)
    return steps.filter(F.col("hours") > 0).select(
        "source", F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("gap_start"),
        F.timestamp_seconds(F.col("next") * 3600).alias("gap_end"), "hours")


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of hours for which a source has no posts, to be collected again."""
    return gaps_of(known_posts(scored_posts(spark, folder)))


COLLECTION_GAPS_SQL = f"""WITH {SCORED_POSTS_CTES},
present AS (SELECT DISTINCT source, date_trunc('hour', event_ts) AS hour FROM scored WHERE event_ts IS NOT NULL AND {_SQL_KNOWN}),
grid AS (
  SELECT s.source, g.hour FROM (VALUES ('reddit'), ('twitter'), ('imgur'), ('memedroid')) s(source),
         (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM present) g
),
missing AS (SELECT * FROM grid ANTI JOIN present USING (source, hour)),
islands AS (SELECT *, hour - row_number() OVER (PARTITION BY source ORDER BY hour) * INTERVAL 1 HOUR AS island FROM missing)
SELECT source, min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end, count(*) AS hours FROM islands GROUP BY source, island"""
