"""Stored pictures: their bytes for text recognition, and the queue of those still to be recognised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.payload import TEXT_MAP, json_record
from postlens.plans.store import TableStore, default_store_root
from postlens.session import prepare
from postlens.sources.tables import read_table

# First bytes of a file, in hexadecimal, by format; GIF has two versions.
SIGNATURES = (("png", "89504E470D0A1A0A"), ("gif", "474946383761"), ("gif", "474946383961"), ("jpeg", "FFD8FF"))


def decoded(images: DataFrame) -> DataFrame:
    """``image_path``, ``stored_at``, ``length`` and ``content`` as bytes, null where the stored text is no base64."""
    content = F.try_to_binary(F.col("content"), F.lit("base64"))
    return images.select("image_path", "stored_at", content.alias("content")).select(
        "image_path", "stored_at", F.octet_length("content").cast("bigint").alias("length"), "content")


def scan_images(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes of every stored image file by its path."""
    return decoded(read_table(prepare(spark), folder, "stored_images")).select("image_path", "length", "content")


SCAN_IMAGES_SQL = """WITH bytes AS (SELECT image_path, TRY(from_base64(content)) AS content FROM stored_images)
SELECT image_path, octet_length(content) AS length, content FROM bytes"""


def format_of(content: Column) -> Column:
    """``png``, ``gif`` or ``jpeg`` by a file's first bytes; null for anything else."""
    start = F.hex(F.substring(content, 1, 8))
    return F.coalesce(*[F.when(start.startswith(signature), F.lit(name)) for name, signature in SIGNATURES])


def file_id(path: Column) -> Column:
    """A file's name up to its first dot."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)


def answered_images(responses: DataFrame) -> DataFrame:
    """Ids of images whose latest response is an answer: a JSON object without an error."""
    latest = responses.groupBy("image_id").agg(F.max(F.struct("processed_at", "response")).alias("last"))
    fields = json_record(F.col("last.response"), TEXT_MAP)
    return latest.filter(fields.isNotNull() & ~F.map_contains_key(fields, "error")).select("image_id")


def queue_of(images: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pictures without an answer for any of their copies, files that are no images with a ``reason``).

    Copies meet by a digest of their bytes, so only digests are shuffled.
    """
    files = decoded(images).withColumn("format", format_of(F.col("content")))
    reason = F.when(F.col("content").isNull(), "no_content").when(F.col("length") == 0, "empty").otherwise("no_image")
    others = files.filter(F.col("format").isNull()).select("image_path", "stored_at", reason.alias("reason"))
    pictures = files.filter(F.col("format").isNotNull()).select(
        "image_path", "stored_at", "format", "length", F.sha2("content", 256).alias("digest"), file_id(F.col("image_path")).alias("image_id"))
    known = pictures.join(answered_images(responses).withColumn("answered", F.lit(True)), "image_id", "left")
    queue = known.groupBy("digest", "format", "length").agg(
        F.min("image_path").alias("image_path"), F.count(F.lit(1)).alias("copies"), F.min("stored_at").alias("first_stored_at"),
        F.bool_or(F.coalesce("answered", F.lit(False))).alias("answered"))
    return queue.filter(~F.col("answered")).select(
        "image_path", "format", F.col("length").alias("bytes"), "copies", "first_stored_at"), others


def recognition_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pictures that still need text recognition; files that are no images are published beside the queue."""
    spark = prepare(spark)
    queue, others = queue_of(read_table(spark, folder, "stored_images"), read_table(spark, folder, "ocr_results"))
    TableStore(spark, default_store_root(spark, folder)).publish("files_without_image", others)
    return queue


RECOGNITION_QUEUE_SQL = """WITH latest AS (
  SELECT image_id, response, row_number() OVER (PARTITION BY image_id ORDER BY processed_at DESC, response DESC NULLS LAST) AS k FROM ocr_results
),
answered AS (
  SELECT image_id FROM latest WHERE k = 1 AND CASE WHEN json_valid(response) THEN json_type(response) = 'OBJECT' AND NOT json_exists(response, '$.error') ELSE false END
),
bytes AS (SELECT image_path, stored_at, TRY(from_base64(content)) AS b FROM stored_images),
files AS (
  SELECT *, CASE WHEN starts_with(hex(b), '89504E470D0A1A0A') THEN 'png' WHEN starts_with(hex(b), '474946383761') OR starts_with(hex(b), '474946383961') THEN 'gif'
                 WHEN starts_with(hex(b), 'FFD8FF') THEN 'jpeg' END AS format,
         string_split(regexp_extract(image_path, '[^/]*$'), '.')[1] IN (SELECT image_id FROM answered) AS answered
  FROM bytes
)
SELECT min(image_path) AS image_path, format, octet_length(b) AS bytes, count(*) AS copies, min(stored_at) AS first_stored_at
FROM files WHERE format IS NOT NULL GROUP BY b, format HAVING NOT bool_or(answered)"""
