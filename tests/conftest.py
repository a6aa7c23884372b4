"""Shared fixtures: one local Spark session, the data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from postlens.session import build_session

TABLES = ("landed_posts", "reddit_listings", "imgur_albums", "tweets", "gallery_pages", "ocr_results",
          "api_submissions", "web_requests", "source_names", "score_refreshes", "export_lines", "stored_images")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="postlens-ckpt-", dir="/tmp")
    session = build_session("local[4]", app_name="postlens-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    root = data_root()
    path = os.path.join(root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB; dates stay dates (Arrow path), maps become key-value lists."""
    result = duck(folder).sql(sql).arrow()
    table = result.read_all() if hasattr(result, "read_all") else result
    return table.to_pandas()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer() and abs(value) < 2 ** 53:
            return int(value)
        return round(value, 9)
    if value is pd.NaT:
        return None
    if isinstance(value, (np.floating,)):
        return _norm(float(value))
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((str(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        if len(value) and all(isinstance(x, tuple) and len(x) == 2 for x in value):
            return tuple(sorted((str(k), _norm(v)) for k, v in value))
        return tuple(_norm(x) for x in value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def rows_of(pdf: pd.DataFrame, cols) -> list:
    out = []
    for row in pdf[list(cols)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(v) for v in row))
    return sorted(out, key=repr)


def sql_cases(*modules) -> list:
    """Every job of the modules that has a DuckDB statement, as test parameters."""
    return [pytest.param(getattr(module, name[:-4].lower()), getattr(module, name), id=name[:-4].lower())
            for module in modules for name in sorted(dir(module))
            if name.endswith("_SQL") and getattr(getattr(module, name[:-4].lower(), None), "__module__", None) == module.__name__]


def assert_same_rows(spark_df, duck_sql: str, folder: str, columns=None):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    a = spark_df.toPandas()
    b = duck_frame(folder, duck_sql)
    cols = columns or list(a.columns)
    assert list(b.columns) == list(a.columns), (list(a.columns), list(b.columns))
    ra, rb = rows_of(a, cols), rows_of(b, cols)
    if ra != rb:
        only_a = [r for r in ra if r not in set(rb)][:5]
        only_b = [r for r in rb if r not in set(ra)][:5]
        raise AssertionError(f"{len(ra)} vs {len(rb)} rows\nspark only: {only_a}\nduckdb only: {only_b}")
    return a
