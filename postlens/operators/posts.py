"""Typed views of landed posts.

Per-source tables parse the payload with a declared schema and apply the
source's eligibility threshold; the wide table puts every payload field in
a source-prefixed column; the unified tables carry one comparable score,
event time or tag list across sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import payload as P
from postlens.functions.sql_fragments import (
    ELIGIBLE_EXPR, EVENT_TS_EXPR, PARSED_BATCH_ROWS_CTES, POPULARITY_PCT, POPULARITY_UPVOTES, POPULARITY_VOTES, SCORED_POSTS_CTES,
    json_bigint, json_boolean, json_double, json_string)
from postlens.session import prepare
from postlens.sources.landing import batch_rows, dedup_posts
from postlens.sources.tables import read_table


def load_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of post batch files in ``folder``'s ``landed_posts``, with ``batch_ts``."""
    return batch_rows(read_table(prepare(spark), folder, "landed_posts"))


def load_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id (earliest batch wins)."""
    return dedup_posts(load_batches(spark, folder))


def load_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``id`` and ``text`` of each post, without moving its other fields."""
    return dedup_posts(load_batches(spark, folder), ["text"])


def score_posts(posts: DataFrame) -> DataFrame:
    """Add parsed payloads, ``score``, ``eligible`` and ``event_ts`` to envelope rows."""
    parsed = P.with_payloads(posts)
    return parsed.withColumns({
        "score": P.score_column(),
        "eligible": P.eligible_column(),
        "event_ts": P.event_time_column(),
    })


def scored_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated posts with score, eligibility and event time."""
    return score_posts(load_posts(spark, folder))


# ---------------------------------------------------------------- per source

def typed_reddit(batches: DataFrame) -> DataFrame:
    p = P.parse_payload("reddit").alias("p")
    return (batches.filter(F.col("source") == "reddit").select("*", p)
            .filter(F.col("p.upvotes") > P.THRESHOLDS["reddit"][1])
            .select("id", "p.date", "p.title", "p.upvotes", "p.upvote_ratio", "url", "image_path", "source"))


def reddit_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reddit posts with more than 9 upvotes, repeats kept."""
    return typed_reddit(load_batches(spark, folder))


REDDIT_POSTS_SQL = f"""WITH {PARSED_BATCH_ROWS_CTES}
SELECT id, {json_double('date')} AS date, {json_string('title')} AS title, {json_bigint('upvotes')} AS upvotes,
       {json_double('upvote_ratio')} AS upvote_ratio, url, image_path, source
FROM parsed_rows WHERE source = 'reddit' AND {json_bigint('upvotes')} > 9"""


def typed_twitter(batches: DataFrame) -> DataFrame:
    p = P.parse_payload("twitter").alias("p")
    return (batches.filter(F.col("source") == "twitter").select("*", p)
            .filter(F.col("p.favorite_count") > P.THRESHOLDS["twitter"][1])
            .select("id", "p.created_at", F.col("p.text").alias("text"), "p.favorite_count", "p.retweet_count",
                    P.hashtag_texts(F.col("p.hashtags")).alias("hashtags")))


def twitter_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed twitter posts with more than one like, repeats kept; ``text`` is the tweet."""
    return typed_twitter(load_batches(spark, folder))


TWITTER_HASHTAG_TEXTS = ("(CASE WHEN json_type(j, '$.hashtags') = 'ARRAY' THEN "
                         "list_transform(CAST(json_extract(j, '$.hashtags') AS JSON[]), "
                         "lambda h: CASE WHEN json_type(h) = 'VARCHAR' THEN json_extract_string(h, '$') WHEN json_type(h, '$.text') = 'VARCHAR' THEN json_extract_string(h, '$.text') END) END)")

TWITTER_POSTS_SQL = f"""WITH {PARSED_BATCH_ROWS_CTES}
SELECT id, {json_string('created_at')} AS created_at, {json_string('text')} AS text,
       {json_bigint('favorite_count')} AS favorite_count, {json_bigint('retweet_count')} AS retweet_count,
       {TWITTER_HASHTAG_TEXTS} AS hashtags
FROM parsed_rows WHERE source = 'twitter' AND {json_bigint('favorite_count')} > 1"""


def typed_memedroid(batches: DataFrame) -> DataFrame:
    p = P.parse_payload("memedroid").alias("p")
    pct, votes, upvotes = P.popularity_parts(F.col("p.popularity"))
    return (batches.filter(F.col("source") == "memedroid").select("*", p)
            .select("id", "p.title", "p.tags", "p.date", "p.popularity",
                    pct.alias("upvote_percentage"), votes.alias("number_of_votes"), upvotes.alias("upvotes"))
            .filter(F.col("upvotes") > P.THRESHOLDS["memedroid"][1]))


def memedroid_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed memedroid posts with votes derived from ``P%(V)``, above 100, repeats kept."""
    return typed_memedroid(load_batches(spark, folder))


MEMEDROID_TAG_MAP = ("(CASE WHEN json_type(j, '$.tags') = 'OBJECT' THEN "
                     "map_from_entries(list_transform(json_keys(json_extract(j, '$.tags')), "
                     "lambda k: {'k': k, 'v': json_extract_string(json_extract(j, '$.tags'), '$.\"' || k || '\"')})) END)")

MEMEDROID_POSTS_SQL = f"""WITH {PARSED_BATCH_ROWS_CTES}
SELECT * FROM (
SELECT id, {json_string('title')} AS title, {MEMEDROID_TAG_MAP} AS tags, {json_string('date')} AS date,
       {json_string('popularity')} AS popularity, {POPULARITY_PCT} AS upvote_percentage,
       {POPULARITY_VOTES} AS number_of_votes, {POPULARITY_UPVOTES} AS upvotes
FROM parsed_rows WHERE source = 'memedroid') t WHERE upvotes > 100"""


def typed_imgur(batches: DataFrame) -> DataFrame:
    p = P.parse_payload("imgur").alias("p")
    return (batches.filter(F.col("source") == "imgur").select("*", p)
            .filter(F.col("p.points") > P.THRESHOLDS["imgur"][1])
            .select("id", "p.title", "p.datetime", "p.views", "p.ups", "p.downs", "p.points", "p.nsfw"))


def imgur_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed imgur posts with more than five points, repeats kept."""
    return typed_imgur(load_batches(spark, folder))


IMGUR_POSTS_SQL = f"""WITH {PARSED_BATCH_ROWS_CTES}
SELECT id, {json_string('title')} AS title, {json_bigint('datetime')} AS datetime, {json_bigint('views')} AS views,
       {json_bigint('ups')} AS ups, {json_bigint('downs')} AS downs, {json_bigint('points')} AS points,
       {json_boolean('nsfw')} AS nsfw
FROM parsed_rows WHERE source = 'imgur' AND {json_bigint('points')} > 5"""


def flat_memedroid(batches: DataFrame) -> DataFrame:
    p = P.parse_payload("memedroid").alias("p")
    return (batches.filter(F.col("source") == "memedroid").select("*", p)
            .select("id", "url", "image_path", "extension", "source", "text",
                    "p.date", "p.title", "p.popularity", "p.tags"))


def memedroid_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Every memedroid batch row, no threshold, with its payload fields flattened."""
    return flat_memedroid(load_batches(spark, folder))


MEMEDROID_FLAT_SQL = f"""WITH {PARSED_BATCH_ROWS_CTES}
SELECT id, url, image_path, extension, source, text, {json_string('date')} AS date, {json_string('title')} AS title,
       {json_string('popularity')} AS popularity, {MEMEDROID_TAG_MAP} AS tags
FROM parsed_rows WHERE source = 'memedroid'"""


# ---------------------------------------------------------------- wide table

WIDE_FIELDS = {
    "twitter": [("created_at", "created_at"), ("tweet_text", "text"), ("favorite_count", "favorite_count"),
                ("retweet_count", "retweet_count"), ("hashtags", "hashtags")],
    "memedroid": [("title", "title"), ("tags", "tags"), ("date", "date"), ("popularity", "popularity")],
    "imgur": [("title", "title"), ("datetime", "datetime"), ("views", "views"), ("ups", "ups"),
              ("downs", "downs"), ("points", "points"), ("nsfw", "nsfw")],
    "reddit": [("date", "date"), ("title", "title"), ("upvotes", "upvotes"), ("upvote_ratio", "upvote_ratio")],
}


def widen(batches: DataFrame) -> DataFrame:
    """One select over all sources; each payload is parsed only on its own source's rows."""
    rows = P.with_payloads(batches.filter(F.col("source").isin(*P.SOURCES)))
    cols = [F.col(c) for c in ("id", "url", "image_path", "extension", "source", "text")]
    for source, fields in WIDE_FIELDS.items():
        for out, field in fields:
            value = F.col(f"{P.payload_column(source)}.{field}")
            if source == "twitter" and field == "hashtags":
                value = P.hashtag_texts(value)
            cols.append(value.alias(f"{source}_{out}"))
    return rows.select(*cols)


def wide_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The 26-column table: common columns plus every payload field under a source prefix."""
    return widen(load_batches(spark, folder))


def _wide_sql_fields() -> str:
    typed = {
        "twitter": {"created_at": json_string, "text": json_string, "favorite_count": json_bigint,
                    "retweet_count": json_bigint},
        "memedroid": {"title": json_string, "date": json_string, "popularity": json_string},
        "imgur": {"title": json_string, "datetime": json_bigint, "views": json_bigint, "ups": json_bigint,
                  "downs": json_bigint, "points": json_bigint, "nsfw": json_boolean},
        "reddit": {"date": json_double, "title": json_string, "upvotes": json_bigint, "upvote_ratio": json_double},
    }
    out = []
    for source, fields in WIDE_FIELDS.items():
        for name, field in fields:
            if source == "twitter" and field == "hashtags":
                expr = TWITTER_HASHTAG_TEXTS
            elif source == "memedroid" and field == "tags":
                expr = MEMEDROID_TAG_MAP
            else:
                expr = typed[source][field](field)
            out.append(f"CASE WHEN source = '{source}' THEN {expr} END AS {source}_{name}")
    return ",\n       ".join(out)


WIDE_POSTS_SQL = f"""WITH {PARSED_BATCH_ROWS_CTES}
SELECT id, url, image_path, extension, source, text,
       {_wide_sql_fields()}
FROM parsed_rows WHERE source IN ('reddit', 'twitter', 'imgur', 'memedroid')"""


# ---------------------------------------------------------------- unified

def unify_scores(scored: DataFrame) -> DataFrame:
    return (scored.filter("eligible")
            .select("id", "source", F.col("score").alias("upvotes"), F.col("event_ts").alias("timestamp")))


def unified_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One row per eligible deduplicated post: id, source, comparable score and UTC event time."""
    return unify_scores(scored_posts(spark, folder))


UNIFIED_SCORES_SQL = f"""WITH {SCORED_POSTS_CTES}
SELECT id, source, score AS upvotes, event_ts AS timestamp FROM scored WHERE eligible"""


def unify_tags(batches: DataFrame) -> DataFrame:
    rows = P.with_payloads(batches.filter(F.col("source").isin("memedroid", "twitter")), ("memedroid", "twitter"))
    rows = rows.withColumn("eligible", F.coalesce(
        F.when(F.col("source") == "twitter", F.col("twitter_payload.favorite_count") > 1)
        .when(F.col("source") == "memedroid",
              P.popularity_parts(F.col("memedroid_payload.popularity"))[2] > 100), F.lit(False)))
    return (rows.filter("eligible")
            .select("id", "source", F.explode(P.tag_list_column()).alias("tag")))


def unified_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags of eligible memedroid and twitter batch rows, one row per occurrence, exactly as stored."""
    return unify_tags(load_batches(spark, folder))


UNIFIED_TAGS_SQL = f"""WITH {PARSED_BATCH_ROWS_CTES},
eligible_rows AS (
  SELECT *, {ELIGIBLE_EXPR} AS eligible FROM parsed_rows WHERE source IN ('memedroid', 'twitter')
),
tag_lists AS (
  SELECT id, source,
         CASE WHEN source = 'memedroid' THEN map_values({MEMEDROID_TAG_MAP}) ELSE {TWITTER_HASHTAG_TEXTS} END AS tags
  FROM eligible_rows WHERE eligible
)
SELECT id, source, unnest(tags) AS tag FROM tag_lists"""
