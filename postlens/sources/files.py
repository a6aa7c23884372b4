"""File formats at the edges: multi-line JSON documents, image bytes, exported lines and the SQL database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.payload import TEXT_MAP, json_record

CORRUPT = "_corrupt_record"


def read_multiline_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Whole-file JSON documents (an object or an array of objects per file) in permissive mode.

    Malformed documents keep their text in ``_corrupt_record``; fields of the
    wrong type become null.  Each file is read by one task (such files cannot
    be split), so documents should stay the size of one collector pull.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    rows = (spark.read.schema(with_corrupt).option("multiLine", True).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(path))
    return rows.withColumn("file", F.col("_metadata.file_path"))


def read_images(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Image bytes under ``path`` as (image_path, length, content); ``image_path`` is relative to ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern) \
        .option("recursiveFileLookup", True).load(path)
    base = path.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^(file:)?/*", "/")
    return files.select(F.substring(rel, len(base.replace("file:", "")) + 1, 1 << 30).alias("image_path"),
                        "length", "content")


EXPORT_FIELDS = ("id", "url", "image_path", "source", "timestamp", "upvotes", "upvotes_centile", "cluster")


def split_export_lines(lines: DataFrame, text_col: str = "body", key_col: str = "request_id") -> tuple[DataFrame, DataFrame]:
    """(kept export records, rejected lines with a reason).

    A line is kept when it is a JSON object whose ``timestamp`` is a number
    or numeric text.  A rejected line is never replaced by a neighbour.
    """
    rows = lines.select(key_col, text_col, json_record(F.col(text_col), TEXT_MAP).alias("f"))
    written = F.col("f").getItem("timestamp")
    # A cast alone would also take "Infinity" and "12d".
    stamp = F.when(written.rlike(r"^\s*-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"), written.try_cast("double"))
    reason = (F.when(F.col(text_col).isNull(), F.lit("null_line"))
              .when(F.col("f").isNull(), F.lit("not_an_object"))
              .when(stamp.isNull() | F.isnan(stamp), F.lit("bad_timestamp")))
    checked = rows.withColumn("reason", reason)
    kept = checked.filter(F.col("reason").isNull()).select(
        key_col,
        F.col("f").getItem("id").alias("id"), F.col("f").getItem("url").alias("url"),
        F.col("f").getItem("image_path").alias("image_path"), F.col("f").getItem("source").alias("source"),
        F.floor(stamp).try_cast("bigint").alias("timestamp"),
        F.col("f").getItem("upvotes").try_cast("bigint").alias("upvotes"),
        F.col("f").getItem("upvotes_centile").try_cast("double").alias("upvotes_centile"),
        F.col("f").getItem("cluster").alias("cluster"))
    rejected = checked.filter(F.col("reason").isNotNull()).select(key_col, text_col, "reason")
    return kept, rejected


def scan_export_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines posted in bulk to the serving API, read tolerantly; rejected lines are kept with a reason."""
    from postlens.session import prepare
    from postlens.sources.tables import read_table
    from postlens.session import work_folder
    bulk = read_table(prepare(spark), folder, "api_submissions").filter(F.col("endpoint") == "bulk")
    kept, rejected = split_export_lines(bulk)
    rejected.write.mode("errorifexists").parquet(work_folder(spark, "export_rejects"))
    return kept


SCAN_EXPORT_TOLERANT_SQL = """WITH bulk AS (
  SELECT request_id, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object
  FROM api_submissions WHERE endpoint = 'bulk'
),
fields AS (
  SELECT request_id, CASE WHEN is_object THEN body END AS j FROM bulk
)
SELECT request_id, json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.url') AS url,
       json_extract_string(j, '$.image_path') AS image_path, json_extract_string(j, '$.source') AS source,
       CAST(floor(TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)) AS BIGINT) AS timestamp,
       TRY_CAST(json_extract_string(j, '$.upvotes') AS BIGINT) AS upvotes,
       TRY_CAST(json_extract_string(j, '$.upvotes_centile') AS DOUBLE) AS upvotes_centile,
       json_extract_string(j, '$.cluster') AS cluster
FROM fields WHERE j IS NOT NULL AND TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE) IS NOT NULL
  AND NOT isnan(TRY_CAST(json_extract_string(j, '$.timestamp') AS DOUBLE))"""


def sync_to_database(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                     mode: str = "errorifexists") -> dict[str, DataFrame]:
    """Bulk-write serving tables over JDBC and read them back from the database.

    ``tables`` maps table names to DataFrames (sources, posts, scores,
    clusters).  Writes run in parallel from the executors (one connection per
    partition); reads come back as DataFrames over the same connection
    settings.
    """
    out = {}
    for name, df in tables.items():
        df.write.mode(mode).jdbc(url, name, properties=properties)
        out[name] = df.sparkSession.read.jdbc(url, name, properties=properties)
    return out
