"""Landed post batches.

The merge flow lands each hourly pull as a JSON-lines file
``memes_<epoch ms>.json``; other files in the landing area (collector
statistics) are not posts.  The landed rows are available as a table with a
``batch_file`` column (the landing path of each row).  These functions turn
that table into batch rows with their batch time, pick the newest batch and
keep one row per post id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = ("id", "url", "image_path", "extension", "source", "text", "additional_data")

BATCH_PREFIX = "memes_"


def file_name(path: Column) -> Column:
    """Last segment of a landing path (a ``batch=`` folder prefix written by partitioned writers dropped)."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"^[A-Za-z_]+=", "")


def landing_file(path: Column) -> Column:
    """The landing file a row came from.

    Spark writers store one landing file as a folder of part files
    (``.../memes_<ms>.json/part-...``); the folder is the landing file then.
    """
    folder = F.regexp_extract(path, r"^(.*/(?:[A-Za-z_]+=)?memes_[^/]*)/[^/]*$", 1)
    return F.when(folder != "", folder).otherwise(path)


def batch_time(path: Column) -> Column:
    """Batch time: the first digit run of the file name (not of the folders), as epoch milliseconds."""
    millis = F.regexp_extract(file_name(path), r"(\d+)", 1).try_cast("bigint")
    # Digits beyond year 9999 are no file time.
    return F.when(millis <= 253402300799999, F.timestamp_millis(millis))


def is_batch_file(path: Column) -> Column:
    """True for post batch files (name starts ``memes_``)."""
    return F.coalesce(file_name(path).startswith(BATCH_PREFIX), F.lit(False))


def batch_rows(landed: DataFrame) -> DataFrame:
    """Rows of post batch files with their ``batch_ts``; repeats kept, other files skipped."""
    return (
        landed.filter(is_batch_file(F.col("batch_file")))
        .select(*ENVELOPE_COLUMNS, batch_time(F.col("batch_file")).alias("batch_ts"))
    )


def latest_batch_rows(batches: DataFrame) -> DataFrame:
    """Rows of the batch with the greatest batch time.

    The newest time is a scalar subquery: Spark evaluates the aggregate once
    and filters with its value, so no rows pass through the driver.
    """
    newest = batches.agg(F.max("batch_ts")).scalar()
    return batches.filter(F.col("batch_ts") == newest)


# The fields by which repeats of an id compete, the first one counting most.
SURVIVOR_ORDER = ("batch_ts", "additional_data", "text", "url", "image_path", "extension", "source")


def survivor_key(fields: Sequence[str] = SURVIVOR_ORDER) -> Column:
    """Order in which repeats of an id compete: earliest batch, then least payload, then the other fields.

    Nulls sort after values.  The whole key is total over the envelope, so the
    surviving row is the same however the input is partitioned.
    """
    parts = []
    for name in fields:
        parts.extend([F.col(name).isNull().alias(f"no_{name}"), F.col(name)])
    return F.struct(*parts)


def dedup_posts(batches: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null id: the earliest-batch row (ties: least ``additional_data``).

    Implemented as a grouped ``min`` over a struct, which Spark aggregates
    partially on the map side: even an id holding a third of all rows only
    ships one partial row per map task through the shuffle.  The struct holds
    each field once.  With ``columns``, only these are returned beside the id,
    and the fields that rank after them, which cannot change them, are not read.
    """
    fields = SURVIVOR_ORDER
    if columns is not None:
        fields = fields[:1 + max(fields.index(c) for c in columns)]
    best = (batches.filter(F.col("id").isNotNull()).select("id", survivor_key(fields).alias("s"))
            .groupBy("id").agg(F.min("s").alias("s")))
    kept = [c for c in (*ENVELOPE_COLUMNS, "batch_ts") if c in (fields if columns is None else columns)]
    return best.select("id", *[F.col(f"s.{c}").alias(c) for c in kept])


ENVELOPE_SCHEMA = ", ".join(f"{c} string" for c in ENVELOPE_COLUMNS)


def read_landing(spark, folder: str) -> DataFrame:
    """Landed JSON-lines files under ``folder`` as the landed-posts table (envelope + ``batch_file``).

    The schema is declared, so malformed lines become null fields instead of
    a schema-inference pass over every file.
    """
    rows = spark.read.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", True).json(folder)
    return rows.select(*ENVELOPE_COLUMNS, landing_file(F.col("_metadata.file_path")).alias("batch_file"))


def write_landing_batch(rows: DataFrame, folder: str, batch_ms: int) -> str:
    """Land rows as one JSON-lines batch ``memes_<epoch ms>.json`` (a folder of part files) under ``folder``."""
    path = f"{folder.rstrip('/')}/memes_{batch_ms}.json"
    rows.select(*ENVELOPE_COLUMNS).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def land_batches(rows: DataFrame, folder: str) -> None:
    """Land rows as JSON-lines batches, one ``memes_<batch_ms>.json`` per value of ``batch_ms``.

    One write job; each batch is one folder (``batch=memes_<ms>.json``) of
    part files, which the readers above treat as one landing file.  Batches
    are appended to the landing area; nothing there is replaced.  Rows with a
    null ``batch_ms`` land as ``memes_.json``, a batch without a time.
    """
    millis = F.coalesce(F.col("batch_ms").cast("string"), F.lit(""))
    named = rows.withColumn("batch", F.concat(F.lit(BATCH_PREFIX), millis, F.lit(".json")))
    named.select(*ENVELOPE_COLUMNS, "batch").write.mode("append").partitionBy("batch") \
        .option("ignoreNullFields", "false").json(folder)
