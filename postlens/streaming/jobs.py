"""Streaming jobs.

Each job reads a landing folder with the file source, keeps its progress in a
checkpoint under the shared checkpoint folder, and writes through sinks that
are exactly-once on retry: the file sink's own commit log, or ``foreachBatch``
writers that overwrite the folder of their batch id.  A restart therefore
neither loses nor repeats rows.

The ``run_*`` functions process what has arrived as one micro-batch and stop
(``availableNow``); run them after each arrival.  The ``stream_*`` functions of
(spark, folder) replay a stored table through the streaming job, which keeps
running from the first arrival to the last, and return its final output table.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlens.functions.payload import is_json_object
from postlens.functions import payload as P
from postlens.functions.sql_fragments import BATCH_ROWS_CTE, DEDUP_POSTS_CTE, EVENT_TS_EXPR, PARSED_BATCH_ROWS_CTES
from postlens.operators.posts import load_batches, score_posts
from postlens.plans import jobs
from postlens.plans.store import ArtefactStore
from postlens.session import checkpoint_root, prepare
from postlens.sources.landing import (
    ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, batch_time, dedup_posts, landing_file)
from postlens.streaming.replay import land_in_order, land_records_in_order

WATERMARK = "5 hours"
WINDOW = "1 hour"
# Settings that a stream takes over when it starts.  A batch is filtered by the watermark of all batches before it,
# without an empty batch in between to advance it.  Only the last hours' windows of four sources are open at a time.
STREAM_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
WINDOW_CONF = {"spark.sql.shuffle.partitions": "4"}
# Each arrival lists the folders of all batches, which takes a Spark job longer than the driver unless there are many.
LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"}


def stream_root(spark: SparkSession, folder: str, job: str) -> str:
    """A fresh folder for one run of a stream job over one data folder (checkpoint, outputs, landing)."""
    digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/postlens/streams/{digest}/{job}/{uuid.uuid4().hex}"


def landing_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Landed batch rows as a stream, with ``batch_ts``."""
    raw = spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", True).json(landing)
    path = landing_file(F.col("_metadata.file_path"))
    return raw.select(*ENVELOPE_COLUMNS, path.alias("batch_file"), batch_time(path).alias("batch_ts"))


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _start(spark: SparkSession, writers: list[DataStreamWriter], conf: dict[str, str] | None = None) -> list[StreamingQuery]:
    with _settings(spark, STREAM_CONF | (conf or {})):
        return [writer.start() for writer in writers]


def replay(spark: SparkSession, folder: str, job: str, writers: Callable[[SparkSession, str, str], list[DataStreamWriter]],
           output: Callable[[SparkSession, str], DataFrame], conf: dict[str, str] | None = None) -> DataFrame:
    """Land the posts table of ``folder`` batch by batch while the stream runs; its final output.

    A batch lands when the stream has finished the one before.
    """
    root = stream_root(spark, folder, job)
    landing, work = f"{root}/landing", f"{root}/work"
    queries: list[StreamingQuery] = []

    def arrived() -> None:
        if not queries:
            queries.extend(_start(spark, writers(spark, landing, work), conf))
        for query in queries:
            query.processAllAvailable()

    # A few files per batch, whatever the number of the table's partitions; large batches keep several.
    batches = load_batches(prepare(spark), folder).hint("rebalance", F.col("batch_ts"))
    try:
        with _settings(spark, LISTING_CONF):
            land_in_order(batches, landing, arrived)
    finally:
        for query in queries:
            query.stop()
    return output(spark, work)


def _run(spark: SparkSession, writers: list[DataStreamWriter], conf: dict[str, str] | None = None) -> None:
    for query in _start(spark, [writer.trigger(availableNow=True) for writer in writers], conf):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _batch_writer(target: str):
    """A ``foreachBatch`` writer that replaces the folder of its batch id (idempotent on retry)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
    return write


def _written(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """Rows written under ``root``; None before the first write."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(root)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _earlier(spark: SparkSession, root: str, batch_id: int, schema: str | None = None) -> DataFrame | None:
    """Rows that earlier batch ids wrote under ``root``; None before the first write."""
    rows = _written(spark, root, schema)
    return None if rows is None else rows.filter(F.col("batch_id") < batch_id)


def _output(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows written under ``root``, or none of that schema before the first write."""
    rows = _written(spark, root, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


# ---------------------------------------------------------------- hourly volume

def hourly_volume_stream(stream: DataFrame) -> DataFrame:
    """Counts per source and one-hour event-time window; rows whose window closed before the watermark drop."""
    scored = score_posts(stream).filter(F.col("source").isin(*P.SOURCES) & F.col("event_ts").isNotNull())
    return (scored.withWatermark("event_ts", WATERMARK)
            .groupBy(F.window("event_ts", WINDOW), "source").count()
            .select(F.col("window.start").alias("window_start"), "source", F.col("count").alias("n")))


def _hourly_volume_writers(spark: SparkSession, landing: str, root: str) -> list[DataStreamWriter]:
    counts = hourly_volume_stream(landing_stream(spark, landing))
    return [counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{root}/updates"))
            .option("checkpointLocation", f"{root}/checkpoint")]


def _hourly_volume_output(spark: SparkSession, root: str) -> DataFrame:
    """The last update of each window is its final count."""
    rows = _output(spark, f"{root}/updates", "window_start timestamp, source string, n bigint, batch_id int")
    return rows.groupBy("window_start", "source").agg(F.max_by("n", "batch_id").alias("n"))


def run_hourly_volume(spark: SparkSession, landing: str, root: str) -> DataFrame:
    _run(spark, _hourly_volume_writers(spark, landing, root), WINDOW_CONF)
    return _hourly_volume_output(spark, root)


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per source and UTC hour window as batches stream in, late rows dropped by a 5-hour watermark.

    Batches are landed one at a time, as hourly files arrive, and each is
    filtered by the watermark of all earlier batches.
    """
    return replay(spark, folder, "hourly_volume", _hourly_volume_writers, _hourly_volume_output, WINDOW_CONF)


# ---------------------------------------------------------------- dedup

def _new_posts(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """First row per id of a micro-batch, less the ids of earlier batches, written under ``root``/output.

    The folders of earlier batch ids are the set of seen ids; a retried batch
    overwrites only its own folders, so a restart neither re-emits nor loses
    ids.  The batch's rows are written before the comparison, so Spark knows
    their size and need not shuffle the seen ids to find a small batch's.
    """
    schema = f"{ENVELOPE_SCHEMA}, batch_ts timestamp"
    arrived, new = f"{root}/arrived/batch_id={batch_id}", f"{root}/output/batch_id={batch_id}"
    seen = _earlier(spark, f"{root}/output", batch_id, f"{schema}, batch_id int")
    if seen is None:
        dedup_posts(batch).write.mode("overwrite").parquet(new)
    else:
        dedup_posts(batch).write.mode("overwrite").parquet(arrived)
        first = spark.read.schema(schema).parquet(arrived)
        repeats = seen.select("id").join(first.select("id"), "id", "left_semi")
        first.join(repeats, "id", "left_anti").write.mode("overwrite").parquet(new)
    return spark.read.schema(schema).parquet(new)


def _dedup_writers(spark: SparkSession, landing: str, root: str) -> list[DataStreamWriter]:
    def write(df: DataFrame, batch_id: int) -> None:
        _new_posts(spark, df, batch_id, root)

    return [landing_stream(spark, landing).writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")]


def _dedup_output(spark: SparkSession, root: str) -> DataFrame:
    schema = "id string, source string, batch_ts timestamp, additional_data string"
    return _output(spark, f"{root}/output", schema).select("id", "source", "batch_ts", "additional_data")


def run_dedup(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Pass each id once: a micro-batch's first row per id unless an earlier batch already passed it."""
    _run(spark, _dedup_writers(spark, landing, root))
    return _dedup_output(spark, root)


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each post id passed through once, the first to arrive winning."""
    return replay(spark, folder, "dedup", _dedup_writers, _dedup_output)


# ---------------------------------------------------------------- landing table

def _validity(stream: DataFrame) -> DataFrame:
    reason = (F.when(F.col("id").isNull(), F.lit("null_id"))
              .when(~F.coalesce(F.col("source").isin(*P.SOURCES), F.lit(False)), F.lit("unknown_source"))
              .when(~is_json_object(F.col("additional_data")), F.lit("bad_payload")))
    return stream.withColumn("reason", reason).withColumn("batch_hour", F.date_trunc("hour", "batch_ts"))


def _land_batches_writers(spark: SparkSession, landing: str, root: str) -> list[DataStreamWriter]:
    checked = _validity(landing_stream(spark, landing))
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    invalid = checked.filter(F.col("reason").isNotNull())
    return [valid.writeStream.format("parquet").partitionBy("batch_hour", "source")
            .option("path", f"{root}/table").option("checkpointLocation", f"{root}/checkpoint_table"),
            invalid.writeStream.format("parquet").option("path", f"{root}/quarantine")
            .option("checkpointLocation", f"{root}/checkpoint_quarantine")]


def _land_batches_output(spark: SparkSession, root: str) -> DataFrame:
    return _output(spark, f"{root}/table", f"{ENVELOPE_SCHEMA}, batch_ts timestamp").select(*ENVELOPE_COLUMNS, "batch_ts")


def run_land_batches(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Valid rows to a landing table partitioned by batch hour and source; the rest to quarantine.

    Both sinks are file sinks: their commit logs make every batch land once.
    """
    _run(spark, _land_batches_writers(spark, landing, root))
    return _land_batches_output(spark, root)


def stream_land_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Validated batch rows landed into a table partitioned by batch hour and source."""
    return replay(spark, folder, "land_batches", _land_batches_writers, _land_batches_output)


# ---------------------------------------------------------------- scoring

def _score_writers(spark: SparkSession, landing: str, root: str) -> list[DataStreamWriter]:
    store = ArtefactStore(spark, f"{root}/store")
    frozen: list[jobs.Artefacts] = []

    def write(df: DataFrame, batch_id: int) -> None:
        scored = score_posts(_new_posts(spark, df, batch_id, f"{root}/posts"))
        if batch_id == 0:
            jobs.run_daily(spark, jobs.store_scored(scored), store, f"{root}/daily_export")
            out = spark.createDataFrame([], jobs.HOURLY_EXPORT_SCHEMA)
        else:
            if not frozen:
                frozen.append(jobs.stored_artefacts(store, store.current()))
            out = jobs.score_with(scored, frozen[0])
        out.write.mode("overwrite").parquet(f"{root}/output/batch_id={batch_id}")

    return [landing_stream(spark, landing).writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")]


def _score_output(spark: SparkSession, root: str) -> DataFrame:
    return _output(spark, f"{root}/output", jobs.HOURLY_EXPORT_SCHEMA).drop("batch_id")


def run_score(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """The first batch trains the daily artefacts; every later batch is scored against them.

    Per micro-batch: its first row per id, less ids seen in earlier batches,
    is scored as the hourly job scores a new batch.  Outputs and new posts are
    written per batch id, so a retried batch replaces its own output; batch 0
    always trains and emits nothing.  The artefacts are read once per start.
    """
    _run(spark, _score_writers(spark, landing, root))
    return _score_output(spark, root)


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each arriving batch scored against the artefacts trained on the first batch."""
    return replay(spark, folder, "score", _score_writers, _score_output)


# ---------------------------------------------------------------- batch twins as DuckDB statements

STREAM_HOURLY_VOLUME_SQL = f"""WITH {PARSED_BATCH_ROWS_CTES},
rows AS (
  SELECT batch_ts, source, {EVENT_TS_EXPR} AS event_ts FROM parsed_rows
  WHERE source IN ('reddit', 'twitter', 'imgur', 'memedroid')
),
valid AS (SELECT * FROM rows WHERE event_ts IS NOT NULL),
batch_max AS (SELECT batch_ts, max(event_ts) AS m FROM valid GROUP BY batch_ts),
marks AS (
  SELECT batch_ts, max(m) OVER (ORDER BY batch_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 HOUR AS wm
  FROM batch_max
)
SELECT date_trunc('hour', v.event_ts) AS window_start, v.source, count(*) AS n
FROM valid v JOIN marks k ON v.batch_ts IS NOT DISTINCT FROM k.batch_ts
WHERE k.wm IS NULL OR date_trunc('hour', v.event_ts) + INTERVAL 1 HOUR > k.wm
GROUP BY 1, 2"""

STREAM_DEDUP_SQL = f"""WITH {BATCH_ROWS_CTE}, {DEDUP_POSTS_CTE}
SELECT id, source, batch_ts, additional_data FROM posts"""

STREAM_LAND_BATCHES_SQL = f"""WITH {BATCH_ROWS_CTE}
SELECT id, url, image_path, extension, source, text, additional_data, batch_ts FROM batch_rows
WHERE id IS NOT NULL AND source IN ('reddit', 'twitter', 'imgur', 'memedroid')
  AND coalesce(CASE WHEN json_valid(additional_data) THEN json_type(additional_data) = 'OBJECT' END, false)"""


# ---------------------------------------------------------------- serving load

SUBMISSION_SCHEMA = "request_id bigint, received_at timestamp, endpoint string, body string"


def _insert_posts(batch: DataFrame, stored_posts: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(posts first stored by this slice, refused post records)."""
    from postlens.operators import serving as SV
    fresh, rejects = SV.first_posts(batch)
    if stored_posts is None:
        return fresh, rejects
    repeat = fresh.join(stored_posts.select("meme_id"), "meme_id", "left_semi")
    rejects = rejects.unionByName(
        repeat.select("request_id", F.lit(SV.POSTS_ENDPOINT).alias("endpoint"), F.lit("duplicate").alias("reason")))
    return fresh.join(stored_posts.select("meme_id"), "meme_id", "left_anti"), rejects


def _insert_children(batch: DataFrame, endpoint: str, parents: DataFrame,
                     stored: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(scores or labels first stored by this slice, refused records of that endpoint)."""
    from postlens.operators import serving as SV
    loader = SV.load_scores_from if endpoint == SV.SCORES_ENDPOINT else SV.load_clusters_from
    kept, refused = loader(batch, parents)
    if stored is None:
        return kept, refused
    stored_ids = stored.select("meme_id")
    again = batch.filter(F.col("endpoint") == endpoint).select(
        "request_id", F.get_json_object("body", "$.id").alias("meme_id")) \
        .join(kept.join(stored_ids, "meme_id", "left_semi").select("meme_id"), "meme_id", "left_semi") \
        .join(refused.select("request_id"), "request_id", "left_anti")
    refused = refused.unionByName(again.select("request_id", F.lit(endpoint).alias("endpoint"),
                                               F.lit("duplicate").alias("reason")))
    return kept.join(stored_ids, "meme_id", "left_anti"), refused


def run_serving_load(spark: SparkSession, landing: str, sources: DataFrame, root: str) -> DataFrame:
    """Apply the API log to the serving tables as it streams in; every table is written per batch id.

    Records of earlier slices always arrived earlier, so an id stored before
    wins over every record of the current slice; a retried slice rewrites
    only the folders of its batch id.  Posts are stored with their source's
    name; keys are given over all stored names, so they do not depend on the
    order in which names arrive.
    """
    from postlens.operators import serving as SV

    def write(df: DataFrame, batch_id: int) -> None:
        batch = df.persist()
        stored = {t: _earlier(spark, f"{root}/{t}", batch_id) for t in ("posts", "scores", "clusters")}
        stored = {t: (v.drop("batch_id") if v is not None else None) for t, v in stored.items()}
        posts, rejects = _insert_posts(batch, stored["posts"])
        posts.write.mode("overwrite").parquet(f"{root}/posts/batch_id={batch_id}")
        parents = spark.read.parquet(f"{root}/posts").filter(F.col("batch_id") <= batch_id).drop("batch_id")
        for endpoint, name in ((SV.SCORES_ENDPOINT, "scores"), (SV.CLUSTERS_ENDPOINT, "clusters")):
            kept, refused = _insert_children(batch, endpoint, parents, stored[name])
            kept.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
            rejects = rejects.unionByName(refused)
        rejects.write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}")
        batch.unpersist()

    stream = spark.readStream.schema(SUBMISSION_SCHEMA).option("recursiveFileLookup", True).json(landing)
    _run(spark, [stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")])
    schema = "meme_id string, url string, image_path string, source string, meme_datetime timestamp"
    posts, _ = SV.with_source_keys(_output(spark, f"{root}/posts", schema), sources)
    return posts.select("meme_id", "url", "image_path", "source_id", "meme_datetime")


def stream_serving_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Posted records applied to the serving tables as they arrive, in arrival order.

    ``root`` (default: a fresh folder) receives the landing files, the
    checkpoint and the tables under ``<root>/work``.
    """
    from postlens.sources.tables import read_table
    spark = prepare(spark)
    root = root or stream_root(spark, folder, "serving_load")
    submissions = read_table(spark, folder, "api_submissions")
    sources = read_table(spark, folder, "source_names")
    return land_records_in_order(
        submissions.select("request_id", "received_at", "endpoint", "body"), f"{root}/landing", "received_at", "quarter",
        lambda: run_serving_load(spark, f"{root}/landing", sources, f"{root}/work"))
