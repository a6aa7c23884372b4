"""Reading the input tables of a deployment folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reads are
plain ``spark.read.parquet`` so column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
