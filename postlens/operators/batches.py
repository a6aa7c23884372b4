"""Batch-level reads and audits of the landing area.

Collection statistics as grouped tables: rows per batch and source, a
per-batch pivot, running volumes, a per-file audit, plus the scans of all
batches and of the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.payload import is_json_object
from postlens.functions import payload as P
from postlens.functions.sql_fragments import (
    BATCH_ROWS_CTE, ELIGIBLE_EXPR, SCORED_POSTS_CTES, parsed_cte)
from postlens.operators.posts import load_batches, scored_posts
from postlens.session import prepare
from postlens.sources.landing import is_batch_file, latest_batch_rows
from postlens.sources.tables import read_table


def scan_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every post batch row, repeats kept, with its batch time."""
    return load_batches(spark, folder)


SCAN_BATCHES_SQL = f"""WITH {BATCH_ROWS_CTE}
SELECT id, url, image_path, extension, source, text, additional_data, batch_ts FROM batch_rows"""


def scan_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest batch only, repeats kept."""
    return latest_batch_rows(load_batches(spark, folder))


SCAN_LATEST_BATCH_SQL = f"""WITH {BATCH_ROWS_CTE}
SELECT id, url, image_path, extension, source, text, additional_data, batch_ts FROM batch_rows
WHERE batch_ts = (SELECT max(batch_ts) FROM batch_rows)"""


def count_by_batch_and_source(batches: DataFrame) -> DataFrame:
    return batches.groupBy("batch_ts", "source").agg(F.count(F.lit(1)).alias("n"))


def batch_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (batch, source), repeats included; a null source is its own group."""
    return count_by_batch_and_source(load_batches(spark, folder))


BATCH_SOURCE_COUNTS_SQL = f"""WITH {BATCH_ROWS_CTE}
SELECT batch_ts, source, count(*) AS n FROM batch_rows GROUP BY batch_ts, source"""


def pivot_by_source(batches: DataFrame) -> DataFrame:
    """One row per batch, one count column per known source (0 when none).

    Conditional counts instead of ``pivot``: the source list is fixed, so
    no extra job is needed to discover the pivot values.
    """
    return batches.groupBy("batch_ts").agg(*[
        F.count_if(F.coalesce(F.col("source") == s, F.lit(False))).alias(s) for s in P.SOURCES
    ])


def batch_volume_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per batch with reddit, twitter, imgur and memedroid row counts."""
    return pivot_by_source(load_batches(spark, folder))


BATCH_VOLUME_PIVOT_SQL = f"""WITH {BATCH_ROWS_CTE}
SELECT batch_ts, count(*) FILTER (WHERE source = 'reddit') AS reddit, count(*) FILTER (WHERE source = 'twitter') AS twitter,
       count(*) FILTER (WHERE source = 'imgur') AS imgur, count(*) FILTER (WHERE source = 'memedroid') AS memedroid
FROM batch_rows GROUP BY batch_ts"""


def running_volume(pivot: DataFrame) -> DataFrame:
    """Running total per source over batches in time order; the first batch counts but has no row.

    The window runs over the pivot table (one row per batch), not over posts.
    """
    long = pivot.select("batch_ts", F.explode(F.array(*[
        F.struct(F.lit(s).alias("source"), F.col(s).alias("n")) for s in P.SOURCES])).alias("c")) \
        .select("batch_ts", "c.source", "c.n")
    w = Window.partitionBy("source").orderBy(F.col("batch_ts").asc_nulls_first())
    running = long.select("batch_ts", "source",
                          F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative"),
                          F.row_number().over(w).alias("_i"))
    return running.filter(F.col("_i") > 1).drop("_i")


def cumulative_batch_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Running row totals per source over batches, without the earliest batch's rows."""
    return running_volume(pivot_by_source(load_batches(spark, folder)))


CUMULATIVE_BATCH_VOLUME_SQL = f"""WITH {BATCH_ROWS_CTE},
volumes AS (
  SELECT batch_ts, count(*) FILTER (WHERE source = 'reddit') AS reddit, count(*) FILTER (WHERE source = 'twitter') AS twitter,
         count(*) FILTER (WHERE source = 'imgur') AS imgur, count(*) FILTER (WHERE source = 'memedroid') AS memedroid
  FROM batch_rows GROUP BY batch_ts
),
long AS (
  SELECT batch_ts, 'reddit' AS source, reddit AS n FROM volumes UNION ALL
  SELECT batch_ts, 'twitter', twitter FROM volumes UNION ALL
  SELECT batch_ts, 'imgur', imgur FROM volumes UNION ALL
  SELECT batch_ts, 'memedroid', memedroid FROM volumes
),
running AS (
  SELECT batch_ts, source, sum(n) OVER (PARTITION BY source ORDER BY batch_ts NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative,
         row_number() OVER (PARTITION BY source ORDER BY batch_ts NULLS FIRST) AS i
  FROM long
)
SELECT batch_ts, source, CAST(cumulative AS BIGINT) AS cumulative FROM running WHERE i > 1"""


def audit_files(landed: DataFrame) -> DataFrame:
    """Per landed file and source: rows, distinct ids, eligible rows, broken payloads, batch flag."""
    rows = P.with_payloads(landed).withColumn("eligible", P.eligible_column())
    bad = ~is_json_object(F.col("additional_data"))
    return rows.groupBy("batch_file", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count_if("eligible").alias("eligible"),
        F.count_if(bad).alias("bad_payload"),
    ).withColumn("is_batch", is_batch_file(F.col("batch_file")))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of every landed file per source, posts and collector statistics alike."""
    return audit_files(read_table(prepare(spark), folder, "landed_posts"))


INGEST_AUDIT_SQL = f"""WITH {parsed_cte("parsed_all", "landed_posts")}
SELECT batch_file, source, count(*) AS rows, count(DISTINCT id) AS ids, count(*) FILTER (WHERE {ELIGIBLE_EXPR}) AS eligible,
       count(*) FILTER (WHERE j IS NULL) AS bad_payload,
       starts_with(regexp_extract(batch_file, '[^/]*$'), 'memes_') AS is_batch
FROM parsed_all GROUP BY batch_file, source"""


def event_times(scored: DataFrame) -> DataFrame:
    return (scored.filter(F.col("source").isin(*P.SOURCES))
            .select("id", "source", "event_ts", F.to_date("event_ts").alias("day"),
                    F.hour("event_ts").cast("int").alias("hour")))


def post_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each deduplicated post's UTC event time with its calendar day and hour."""
    return event_times(scored_posts(spark, folder))


POST_EVENT_TIME_SQL = f"""WITH {SCORED_POSTS_CTES}
SELECT id, source, event_ts, CAST(event_ts AS DATE) AS day, CAST(hour(event_ts) AS INTEGER) AS hour
FROM scored WHERE source IN ('reddit', 'twitter', 'imgur', 'memedroid')"""


def distinct_texts(batches: DataFrame) -> DataFrame:
    """One row per exact text (null is one group): the smallest id and the row count.

    ``min`` and ``count`` aggregate partially before the shuffle, so a caption
    repeated on a third of all rows costs one partial row per map task.
    """
    return (batches.filter(F.col("id").isNotNull())
            .groupBy("text").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")))


def dedup_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows: one per exact text with a fixed survivor id."""
    return distinct_texts(load_batches(spark, folder))


DEDUP_BY_TEXT_SQL = f"""WITH {BATCH_ROWS_CTE}
SELECT text, min(id) AS id, count(*) AS n FROM batch_rows WHERE id IS NOT NULL GROUP BY text"""

