"""Readers and writers at the edges: landing batches, multi-line JSON, image bytes, exported lines."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sources import files
from postlens.sources.landing import ENVELOPE_COLUMNS, batch_rows, land_batches, read_landing, write_landing_batch
from tests.conftest import assert_same_rows


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="postlens-files-", dir="/tmp")


def test_landing_round_trip(spark, sf0001):
    # Landing the landed rows again and reading them back gives the same batch rows and batch times.
    from postlens.operators.posts import load_batches
    batches = load_batches(spark, sf0001)
    folder = _scratch()
    land_batches(batches.withColumn("batch_ms", F.unix_millis("batch_ts")), folder)
    again = batch_rows(read_landing(spark, folder))
    assert again.exceptAll(batches).count() == 0 and batches.exceptAll(again).count() == 0


def test_single_batch_file_and_folder_digits(spark):
    folder = os.path.join(_scratch(), "run2024")
    rows = spark.createDataFrame([("a", "u", "p", "jpg", "reddit", "t", "{}")],
                                 ", ".join(f"{c} string" for c in ENVELOPE_COLUMNS))
    write_landing_batch(rows, folder, 1578032165817)
    got = batch_rows(read_landing(spark, folder)).collect()
    assert len(got) == 1 and got[0]["batch_ts"] == dt.datetime(2020, 1, 3, 6, 16, 5, 817000)


def test_multiline_documents_are_permissive(spark):
    folder = _scratch()
    # Made-up documents: one well-formed array, one truncated object.
    with open(os.path.join(folder, "good.json"), "w") as fh:
        fh.write('[\n {"id": "a", "url": "u1"},\n {"id": "b", "url": "u2"}\n]\n')
    with open(os.path.join(folder, "bad.json"), "w") as fh:
        fh.write('{"id": "c",\n "url": ')
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("url", T.StringType())])
    rows = files.read_multiline_json(spark, folder, schema).cache()
    good = {r["id"] for r in rows.filter(F.col("_corrupt_record").isNull()).collect()}
    bad = rows.filter(F.col("_corrupt_record").isNotNull()).count()
    assert good == {"a", "b"} and bad == 1


def test_image_bytes(spark):
    folder = _scratch()
    os.makedirs(os.path.join(folder, "images"))
    # Made-up bytes standing in for two image files.
    for name, data in (("p1.jpg", b"\xff\xd8abc"), ("p2.png", b"\x89PNGxyz")):
        with open(os.path.join(folder, "images", name), "wb") as fh:
            fh.write(data)
    got = {r["image_path"]: (r["length"], bytes(r["content"])) for r in files.read_images(spark, folder).collect()}
    assert got == {"images/p1.jpg": (5, b"\xff\xd8abc"), "images/p2.png": (7, b"\x89PNGxyz")}


def test_export_lines_rejects_keep_reasons(spark):
    # Made-up export lines, including malformed and non-object ones.
    lines = spark.createDataFrame([
        (1, '{"id": "a", "timestamp": 1591269415.7, "upvotes": 3}'), (2, '{"id": "b", "timestamp": "12"}'),
        (3, '{"id": "c", "timestamp": "soon"}'), (4, '[1]'), (5, None), (6, '{"id": "d"'),
    ], "request_id bigint, body string")
    kept, rejected = files.split_export_lines(lines)
    assert {(r["id"], r["timestamp"]) for r in kept.collect()} == {("a", 1591269415), ("b", 12)}
    assert {r["request_id"]: r["reason"] for r in rejected.collect()} == {
        3: "bad_timestamp", 4: "not_an_object", 5: "null_line", 6: "not_an_object"}


def test_export_tolerant_matches_sql(spark, sf001, odd):
    assert_same_rows(files.scan_export_tolerant(spark, sf001), files.SCAN_EXPORT_TOLERANT_SQL, sf001)
    assert_same_rows(files.scan_export_tolerant(spark, odd), files.SCAN_EXPORT_TOLERANT_SQL, odd)
