"""Single bad values must be refused or become null; they must not stop a job. All inputs are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlens.functions.payload import epoch_seconds_to_timestamp, is_json_object
from postlens.operators import serving
from postlens.sources.files import split_export_lines
from postlens.sources.landing import batch_time


def test_json_objects_with_text_after_them_are_refused(spark):
    texts = ['{"a":1} x', '{"a":1}', '{"a":1},{"b":2}', "[1]", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", is_json_object(F.col("t")))
    assert dict(map(tuple, rows.collect())) == {0: False, 1: True, 2: False, 3: False, 4: False}


def test_times_beyond_the_calendar_are_null(spark):
    rows = spark.createDataFrame([(1.6e18, "/x/memes_99999999999999999.json")], "s double, f string")
    assert tuple(rows.select(epoch_seconds_to_timestamp(F.col("s")), batch_time(F.col("f"))).first()) == (None, None)


def test_submitted_numbers(spark):
    post = '{"id":"%s","url":"u","image_path":"p","source":"reddit","meme_timestamp":"%s"}'
    stamps = {"good": "10", "nanoseconds": "1600000000000000000", "line": "10\\n"}
    rows = [(i, "memes", post % pair) for i, pair in enumerate(stamps.items())]
    rows.append((9, "memes_scores", '{"id":"good","upvotes":"3","upvotes_centile":"1e-05"}'))
    sent = spark.createDataFrame(rows, "request_id long, endpoint string, body string")
    found = {r.request_id: r.reason for e in ("memes", "memes_scores") for r in serving.classify(sent, e).collect()}
    assert found == {0: None, 1: "bad_value", 2: "bad_value", 9: None}


def test_export_timestamps_must_be_numbers(spark):
    lines = [(i, '{"id":"a","timestamp":%s}' % t) for i, t in enumerate(["12.5", '"12"', '"Infinity"', '"12d"'])]
    kept, refused = split_export_lines(spark.createDataFrame(lines, "request_id long, body string"))
    assert {r.request_id: r.timestamp for r in kept.collect()} == {0: 12, 1: 12}
    assert {r.reason for r in refused.collect()} == {"bad_timestamp"}
