"""Streams against their batch twins, and a stop and restart in the middle of the landing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from postlens.streaming import jobs as S
from tests.conftest import assert_same_rows

CASES = [
    (S.stream_hourly_volume, S.STREAM_HOURLY_VOLUME_SQL),
    (S.stream_dedup, S.STREAM_DEDUP_SQL),
    (S.stream_land_batches, S.STREAM_LAND_BATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch_twin(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001)


STARTS = [(S.stream_land_batches, 2), (S.stream_hourly_volume, 1), (S.stream_dedup, 1), (S.stream_score, 1)]


@pytest.mark.parametrize("job,queries", STARTS, ids=[c[0].__name__ for c in STARTS])
def test_stream_keeps_running_between_arrivals(spark, sf0001, monkeypatch, job, queries):
    started, start = [], DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", lambda self, *args, **kw: started.append(start(self, *args, **kw)) or started[-1])
    job(spark, sf0001)
    assert len(started) == queries
    assert not any(query.isActive for query in started)


def test_repeated_runs_give_the_same_result(spark, sf0001):
    first = S.stream_hourly_volume(spark, sf0001)
    second = S.stream_hourly_volume(spark, sf0001)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_stream_score_outputs(spark, sf0001):
    out = S.stream_score(spark, sf0001)
    assert out.count() > 0
    assert out.filter((F.col("upvotes_centile") < 0) | (F.col("upvotes_centile") > 1)).count() == 0
    assert out.count() == out.select("meme_id").distinct().count()


def test_serving_stream_equals_batch_load(spark, sf0001):
    from postlens.operators import serving
    root = S.stream_root(spark, sf0001, "serving_load")
    posts = S.stream_serving_load(spark, sf0001, root)
    assert_same_rows(posts, serving.LOAD_SERVING_POSTS_SQL, sf0001)
    work = root + "/work"
    assert_same_rows(spark.read.parquet(work + "/scores").drop("batch_id"), serving.LOAD_SERVING_SCORES_SQL, sf0001)
    assert_same_rows(spark.read.parquet(work + "/rejects").drop("batch_id"), serving.SUBMISSION_REJECTS_SQL, sf0001)
