"""Physical plans stay JVM-side and join on keys."""

import pytest

from postlens.operators import  posts

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = posts.reddit_posts(spark, sf0001)
    plan = _plan(df)
    assert "FileScan parquet" in plan or "Scan parquet" in plan
    scan = [line for line in plan.splitlines() if "parquet" in line.lower()][0]
    assert "EqualTo(source,reddit)" in scan
    columns = scan.split("[", 1)[1].split("]", 1)[0]
    names = {c.split("#")[0] for c in columns.split(",")}
    assert names == {"id", "url", "image_path", "source", "additional_data", "batch_file"}
