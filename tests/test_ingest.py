"""Collector pulls, text recognition responses and gallery pages."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from postlens.operators import ingest
from tests.conftest import assert_same_rows

CASES = [
    (ingest.ingest_reddit, ingest.INGEST_REDDIT_SQL),
    (ingest.ingest_imgur, ingest.INGEST_IMGUR_SQL),
    (ingest.ingest_twitter, ingest.INGEST_TWITTER_SQL),
    (ingest.ocr_text, ingest.OCR_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


# A made-up gallery page following the site's template: one complete article,
# a video, one with reordered attributes and no tags, one without a rating,
# and article markup hidden in a script and a comment.
PAGE = """<html><head><script>var s = "<article class=\\"gallery-item\\">x</article>";</script></head><body>
<!-- <article class="gallery-item">old</article> -->
<div class="gallery-memes-container">
  <article class="gallery-item">
    <a class="dyn-link" href="/detail/1">open</a>
    <time datetime="2020-04-10T12:01:06"></time>
    <img class="img-responsive" alt="Monday again - meme" src="https://img.example.com/images/UP1/abc.jpeg">
    <div class="tags-container"><a class="dyn-link"> office life </a><a class="dyn-link">memes</a></div>
    <span class="green-1">56%</span><span class="item-rating-vote-count">(117)</span>
  </article>
  <article class="gallery-item">
    <a class="dyn-link" href="/detail/2">open</a>
    <time datetime="2020-04-10T12:02:00"></time>
    <video src="https://img.example.com/v.mp4"></video>
  </article>
  <article class="gallery-item">
    <a class="dyn-link" href="/detail/3">open</a>
    <time datetime="2020-04-10T12:03:00"></time>
    <img src="https://img.example.com/images/UP2/d.e.png" alt="Tom &amp; Jerry - meme" class="img-responsive">
    <span class="red-2">10%</span><span class="item-rating-vote-count">(5)</span>
  </article>
  <article class="gallery-item">
    <a class="dyn-link" href="/detail/4">open</a>
    <time datetime="2020-04-10T12:04:00"></time>
    <img class="img-responsive" alt="No rating - meme" src="https://img.example.com/images/UP3/f.jpg">
  </article>
  <nav class="hidden"><a href="/latest/2">next</a></nav>
</div></body></html>"""


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(
        [(1, "https://h.example/memes/latest", PAGE, dt.datetime(2020, 4, 10, 19, 30)),
         (2, "https://h.example/memes/latest/2", None, dt.datetime(2020, 4, 10, 19, 30))],
        "page_id bigint, url string, html string, pulled_at timestamp")


def test_ocr_text_cases(spark):
    rows = [("a", '{}', dt.datetime(2020, 1, 1)), ("b", '{"textAnnotations": [{"description": "a\\nb"}]}',
                                                 dt.datetime(2020, 1, 1)),
            ("c", '{"error": {"code": 14}}', dt.datetime(2020, 1, 1)), ("d", '{"textAnnotations": [', dt.datetime(2020, 1, 1)),
            ("e", '{}', dt.datetime(2020, 1, 1)), ("e", '{"textAnnotations": [{"description": "late"}]}',
                                                   dt.datetime(2020, 1, 2))]
    df = spark.createDataFrame(rows, "image_id string, response string, processed_at timestamp")
    got = {r["image_id"]: r["text"] for r in ingest.ocr_texts(df).collect()}
    assert got == {"a": "", "b": "a b", "c": "", "d": None, "e": "late"}


def test_an_existing_target_of_tweets_is_refused(spark, sf0001, tmp_path):
    target = str(tmp_path / "tweets")
    ingest.ingest_twitter(spark, sf0001, target)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest.ingest_twitter(spark, sf0001, target)


def test_assembled_payloads_keep_the_raw_tags(spark, sf001):
    payload = F.try_parse_json("additional_data")
    rows = ingest.assemble_envelopes(spark, sf001).withColumn("p", payload)
    tweets = rows.filter("source = 'twitter'").select("id", F.try_variant_get("p", "$.hashtags", "array<struct<text string, indices array<int>>>").alias("tags"))
    raw = spark.read.parquet(f"{sf001}/tweets.parquet").select(F.col("id").cast("string"), "entities.hashtags").distinct()
    assert tweets.join(raw, "id").filter(~F.col("tags").eqNullSafe(F.col("hashtags"))).count() == 0
    albums = spark.read.parquet(f"{sf001}/imgur_albums.parquet").select(F.explode("images.id").alias("id"), F.col("tags").alias("raw")).distinct()
    images = rows.filter("source = 'imgur'").select("id", F.try_variant_get("p", "$.tags", "array<struct<name string>>").alias("tags"))
    assert images.join(albums, "id").filter(~F.col("tags").eqNullSafe(F.col("raw"))).count() == 0
    assert tweets.filter("size(tags) > 0").count() > 0 and images.filter("size(tags) > 0").count() > 0
