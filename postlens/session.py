"""Session settings and the shared work folder.

Jobs that write intermediate tables, fitted models or streaming checkpoints
put them under the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by all executors, so a lost executor never loses state that
another one needs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package relies on: UTC wall clocks, ANSI casts
# (the code uses try_* functions where input may be malformed) and adaptive
# execution for runtime join selection, partition coalescing and skew splits.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Dirty payloads may repeat a key inside one JSON object; keep the last
    # value instead of failing the whole job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Settings a job needs to be correct, applied to whatever session runs it.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings results depend on: UTC calendar days and hours, tolerant map keys."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "postlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a machine-local fallback would break
    as soon as a task runs on another executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own scratch folder is shared by all its tasks.
        root = tempfile.mkdtemp(prefix="postlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialise(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a plan would otherwise evaluate the same expensive input twice
    (a sort that feeds both a count and a join); it also cuts lineage, so a
    lost executor re-reads the checkpoint instead of re-running the scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/postlens/{name}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of a Parquet table inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")
