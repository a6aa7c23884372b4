"""Collector pulls turned into post envelopes.

The collectors mix network calls with data shaping; here only the shaping
runs, as Spark jobs over tables of already fetched API responses.  Each
pull keeps the posts of its collection window, 4 to 3 hours before the pull
(half-open for reddit and imgur, closed for twitter and the gallery site).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.payload import json_record
from postlens.functions import payload as P
from postlens.functions.text import url_extension
from postlens.session import prepare
from postlens.sources.tables import read_table

WINDOW_START_HOURS = 4
WINDOW_END_HOURS = 3
# A reddit listing is scanned from the newest post down to this many positions.
REDDIT_LISTING_LIMIT = 1500

_HOUR_MICROS = 3600 * 1_000_000


def window_bounds_micros(pulled_at: Column) -> tuple[Column, Column]:
    """(start, end) of a pull's collection window in epoch microseconds."""
    at = F.unix_micros(pulled_at)
    return at - WINDOW_START_HOURS * _HOUR_MICROS, at - WINDOW_END_HOURS * _HOUR_MICROS


# ---------------------------------------------------------------- reddit

def reddit_envelopes(listings: DataFrame, limit: int = REDDIT_LISTING_LIMIT, keep_pull: bool = False) -> DataFrame:
    """Listing rows of each pull's window, scanning newest first and stopping at the first older post.

    The stop position per pull is one grouped ``min`` (one row per pull);
    rows are then kept by comparing their position with it, so no pull is
    ever gathered into one task.
    """
    start, end = window_bounds_micros(F.col("pulled_at"))
    created = F.col("created_utc") * 1_000_000
    rows = listings.withColumns({"_start": start, "_end": end})
    stops = (rows.filter((F.col("created_utc") * 1_000_000) < F.col("_start"))
             .groupBy("pulled_at").agg(F.min("position").alias("_stop")))
    scanned = (rows.join(stops, "pulled_at", "left")
               .filter((F.col("position") <= limit)
                       & (F.col("_stop").isNull() | (F.col("position") < F.col("_stop")))))
    kept = scanned.filter((created >= F.col("_start")) & (created < F.col("_end")))
    return kept.select(
        F.concat(F.date_format("pulled_at", "yyyyMMddHH"), F.lpad(F.col("position").cast("string"), 6, "0"))
        .alias("id"),
        "url", url_extension(F.col("url")).alias("extension"), F.lit("reddit").alias("source"),
        F.col("created_utc").alias("date"), "title", F.col("score").alias("upvotes"), "upvote_ratio",
        *(["pulled_at"] if keep_pull else []))


def write_by_batch_hour(envelopes: DataFrame, path: str) -> None:
    """Write envelopes as JSON lines, one folder per (batch hour of the pull, source)."""
    (envelopes.withColumn("batch_hour", F.date_format(F.date_trunc("hour", "pulled_at"), "yyyyMMddHH"))
     .drop("pulled_at").write.mode("errorifexists").partitionBy("batch_hour", "source")
     .option("ignoreNullFields", "false").json(path))


def ingest_reddit(spark: SparkSession, folder: str) -> DataFrame:
    """Reddit listing rows inside each pull's window as envelopes with run-hour + position ids.

    The envelopes are also written as JSON lines grouped by batch hour and source.
    """
    from postlens.session import work_folder
    listings = read_table(prepare(spark), folder, "reddit_listings")
    write_by_batch_hour(reddit_envelopes(listings, keep_pull=True), work_folder(spark, "ingest_reddit"))
    return reddit_envelopes(listings)


_SQL_EXT = ("CASE WHEN {u} IS NULL THEN NULL WHEN regexp_extract(regexp_extract({u}, '[^/]*$'), '^[^.]*\\.(\\w+)', 1) = '' "
            "THEN 'png' ELSE regexp_extract(regexp_extract({u}, '[^/]*$'), '^[^.]*\\.(\\w+)', 1) END")

INGEST_REDDIT_SQL = f"""WITH rows AS (
  SELECT *, epoch_us(pulled_at) - 4 * 3600000000 AS s, epoch_us(pulled_at) - 3 * 3600000000 AS e FROM reddit_listings
),
stops AS (SELECT pulled_at, min(position) AS stop FROM rows WHERE created_utc * 1000000 < s GROUP BY pulled_at)
SELECT strftime(r.pulled_at AT TIME ZONE 'UTC', '%Y%m%d%H') || lpad(CAST(r.position AS VARCHAR), 6, '0') AS id,
       r.url, {_SQL_EXT.format(u='r.url')} AS extension, 'reddit' AS source, r.created_utc AS date, r.title,
       r.score AS upvotes, r.upvote_ratio
FROM rows r LEFT JOIN stops t USING (pulled_at)
WHERE r.position <= 1500 AND (t.stop IS NULL OR r.position < t.stop)
  AND r.created_utc * 1000000 >= r.s AND r.created_utc * 1000000 < r.e"""


# ---------------------------------------------------------------- imgur

def imgur_envelopes(albums: DataFrame, keep_tags: bool = False) -> DataFrame:
    """One envelope per image of each image-only album inside its pull's half-open window."""
    start, end = window_bounds_micros(F.col("pulled_at"))
    at = F.col("datetime") * 1_000_000
    image_only = F.coalesce(
        (F.size("images") > 0) & F.forall("images", lambda i: F.coalesce(i["type"].contains("image"), F.lit(False))),
        F.lit(False))
    kept = albums.filter((at >= start) & (at < end) & image_only)
    return kept.select("*", F.explode("images").alias("img")).select(
        "pulled_at", F.col("img.id").alias("id"), "post_id", F.col("img.link").alias("url"),
        url_extension(F.col("img.link")).alias("extension"), F.lit("imgur").alias("source"),
        "title", "datetime", "views", "ups", "downs", "points", "nsfw", *(["tags"] if keep_tags else []))


def ingest_imgur(spark: SparkSession, folder: str) -> DataFrame:
    """Imgur album images inside each pull's window; siblings carry the album's scores.

    The envelopes are also written as JSON lines grouped by batch hour and source.
    """
    from postlens.session import work_folder
    envelopes = imgur_envelopes(read_table(prepare(spark), folder, "imgur_albums"))
    write_by_batch_hour(envelopes, work_folder(spark, "ingest_imgur"))
    return envelopes


INGEST_IMGUR_SQL = f"""WITH kept AS (
  SELECT * FROM imgur_albums
  WHERE datetime * 1000000 >= epoch_us(pulled_at) - 4 * 3600000000 AND datetime * 1000000 < epoch_us(pulled_at) - 3 * 3600000000
    AND images IS NOT NULL AND len(images) > 0
    AND coalesce(list_bool_and(list_transform(images, lambda i: coalesce(contains(i.type, 'image'), false))), false)
),
imgs AS (SELECT *, unnest(images) AS img FROM kept)
SELECT pulled_at, img.id AS id, post_id, img.link AS url, {_SQL_EXT.format(u='img.link')} AS extension, 'imgur' AS source,
       title, datetime, views, ups, downs, points, nsfw
FROM imgs"""


# ---------------------------------------------------------------- twitter

def twitter_envelopes(tweets: DataFrame, whole_hashtags: bool = False) -> DataFrame:
    """English tweets with media inside each pull's closed window, one per (pull, hashtag, id).

    Hashtags are their texts, or the search API's objects if ``whole_hashtags``.
    """
    hashtags = F.col("entities.hashtags") if whole_hashtags else F.transform("entities.hashtags", lambda h: h["text"])
    created = P.utc_text_to_timestamp(F.col("created_at"))
    start, end = window_bounds_micros(F.col("pulled_at"))
    has_media = F.coalesce(F.size("entities.media") > 0, F.lit(False))
    kept = tweets.withColumn("_ts", created).filter(
        (F.col("lang") == "en") & has_media
        & (F.unix_micros("_ts") >= start) & (F.unix_micros("_ts") <= end))
    first_media = F.try_element_at(F.col("entities.media"), F.lit(1))["media_url"]
    return kept.dropDuplicates(["pulled_at", "query_hashtag", "id"]).select(
        "pulled_at", "query_hashtag", F.col("id").cast("string").alias("id"), first_media.alias("url"),
        url_extension(first_media).alias("extension"), F.lit("twitter").alias("source"),
        F.col("_ts").alias("created_at"), "text", "favorite_count", "retweet_count",
        hashtags.alias("hashtags"))


def ingest_twitter(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Hashtag search results inside each pull's window as twitter envelopes.

    The envelopes are also written as JSON lines to ``target``, by default a
    new folder, with one folder per hashtag and pull in it. A target that
    exists is refused.
    """
    from postlens.session import work_folder
    envelopes = twitter_envelopes(read_table(prepare(spark), folder, "tweets"))
    (envelopes.withColumn("pull", F.date_format("pulled_at", "yyyyMMddHHmmss"))
     .write.mode("errorifexists").partitionBy("query_hashtag", "pull").json(target or work_folder(spark, "ingest_twitter")))
    return envelopes


INGEST_TWITTER_SQL = f"""WITH t AS (
  SELECT *, TRY_STRPTIME(created_at, '%Y-%m-%d %H:%M:%S') AS ts FROM tweets
),
kept AS (
  SELECT DISTINCT ON (pulled_at, query_hashtag, id) * FROM t
  WHERE lang = 'en' AND coalesce(len(entities.media) > 0, false)
    AND epoch_us(ts) >= epoch_us(pulled_at) - 4 * 3600000000 AND epoch_us(ts) <= epoch_us(pulled_at) - 3 * 3600000000
)
SELECT pulled_at, query_hashtag, CAST(id AS VARCHAR) AS id, entities.media[1].media_url AS url,
       {_SQL_EXT.format(u='entities.media[1].media_url')} AS extension, 'twitter' AS source, ts AS created_at, text,
       favorite_count, retweet_count, list_transform(entities.hashtags, lambda h: h.text) AS hashtags
FROM kept"""


# ---------------------------------------------------------------- text recognition

OCR_RESPONSE = T.StructType([
    T.StructField("textAnnotations", T.ArrayType(T.StructType([T.StructField("description", T.StringType())]))),
])


def ocr_texts(responses: DataFrame) -> DataFrame:
    """Per image: the first annotation's text of its latest response, newlines as spaces.

    ``''`` for a JSON object without annotations (no text, or an error); null
    for a null or malformed response.  The latest response per image is a
    grouped ``max_by``, aggregated partially before the shuffle.
    """
    latest = responses.groupBy("image_id").agg(
        F.max_by("response", F.struct("processed_at", "response")).alias("response"))
    parsed = json_record(F.col("response"), OCR_RESPONSE)
    first = F.try_element_at(parsed["textAnnotations"], F.lit(1))["description"]
    text = F.when(parsed.isNotNull(), F.replace(F.coalesce(first, F.lit("")), F.lit("\n"), F.lit(" ")))
    return latest.select("image_id", text.alias("text"))


def ocr_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each image's recognised text from its latest text-recognition response."""
    return ocr_texts(read_table(prepare(spark), folder, "ocr_results"))


OCR_TEXT_SQL = """WITH latest AS (
  SELECT image_id, response FROM (
    SELECT image_id, response,
           row_number() OVER (PARTITION BY image_id ORDER BY processed_at DESC, response DESC NULLS LAST) AS rn
    FROM ocr_results) t
  WHERE rn = 1
),
checked AS (
  SELECT image_id, response, coalesce(CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' END, false) AS is_object
  FROM latest
)
SELECT image_id,
       CASE WHEN is_object THEN replace(coalesce(
         CASE WHEN json_type(response, '$.textAnnotations') = 'ARRAY'
              THEN json_extract_string(response, '$.textAnnotations[0].description') END, ''), chr(10), ' ') END AS text
FROM checked"""


# ---------------------------------------------------------------- envelopes

def _json(*cols) -> Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def assemble(reddit: DataFrame, imgur: DataFrame, twitter: DataFrame, memedroid: DataFrame,
             ocr: DataFrame) -> DataFrame:
    """The seven-field envelope of every collector row, with recognised text and the stored image path.

    Inputs are the collector outputs (with ``pulled_at``) and the text per
    image id; the payload becomes JSON text with the source's fields.
    """
    parts = [
        reddit.select("id", "url", "extension", "source", "pulled_at",
                      _json("date", "title", "upvotes", "upvote_ratio").alias("additional_data")),
        imgur.select("id", "url", "extension", "source", "pulled_at",
                     _json("title", "datetime", "views", "ups", "downs", "points", "nsfw", "tags").alias("additional_data")),
        twitter.select("id", "url", "extension", "source", "pulled_at",
                       _json(F.col("id").cast("bigint").alias("id"),
                             F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_at"),
                             "text", "favorite_count", "retweet_count", "hashtags").alias("additional_data")),
        memedroid.select("id", "url", "extension", "source", "pulled_at",
                         _json("title", "tags", "date", "popularity").alias("additional_data")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    texts = ocr.select(F.col("image_id").alias("id"), F.col("text"))
    return rows.join(texts, "id", "left").select(
        "id", "url", F.concat(F.lit("images/"), "id", F.lit("."), "extension").alias("image_path"),
        "extension", "source", "text", "additional_data", "pulled_at")


def assemble_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Collector rows of all four sources merged with recognised text into envelopes, landed as batches."""
    from postlens.operators.gallery import articles_of, fields_of, memedroid_envelopes
    from postlens.session import work_folder
    from postlens.sources.landing import ENVELOPE_COLUMNS, land_batches, read_landing
    spark = prepare(spark)
    pages = read_table(spark, folder, "gallery_pages")
    fields = fields_of(articles_of(pages))
    memedroid = memedroid_envelopes(fields, keep_pull=True)
    envelopes = assemble(
        reddit_envelopes(read_table(spark, folder, "reddit_listings"), keep_pull=True),
        imgur_envelopes(read_table(spark, folder, "imgur_albums"), keep_tags=True),
        twitter_envelopes(read_table(spark, folder, "tweets"), whole_hashtags=True),
        memedroid,
        ocr_texts(read_table(spark, folder, "ocr_results")))
    # Each pull lands as the batch of its hour.
    landing = work_folder(spark, "assembled_landing")
    land_batches(envelopes.withColumn("batch_ms", F.unix_millis(F.date_trunc("hour", "pulled_at"))), landing)
    return read_landing(spark, landing).select(*ENVELOPE_COLUMNS)
