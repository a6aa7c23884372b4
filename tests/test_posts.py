"""Typed per-source posts, the wide table and the unified tables against their DuckDB statements."""

import pytest

from postlens.operators import posts
from tests.conftest import assert_same_rows

CASES = [
    (posts.reddit_posts, posts.REDDIT_POSTS_SQL),
    (posts.twitter_posts, posts.TWITTER_POSTS_SQL),
    (posts.memedroid_posts, posts.MEMEDROID_POSTS_SQL),
    (posts.imgur_posts, posts.IMGUR_POSTS_SQL),
    (posts.memedroid_flat, posts.MEMEDROID_FLAT_SQL),
    (posts.wide_posts, posts.WIDE_POSTS_SQL),
    (posts.unified_scores, posts.UNIFIED_SCORES_SQL),
    (posts.unified_tags, posts.UNIFIED_TAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_thresholds_and_popularity(spark):
    # Made-up envelopes around each threshold edge.
    rows = [
        ("r9", "reddit", '{"upvotes": 9}'), ("r10", "reddit", '{"upvotes": 10}'),
        ("t1", "twitter", '{"favorite_count": 1}'), ("t2", "twitter", '{"favorite_count": 2}'),
        ("m1", "memedroid", '{"popularity": "56%(117)"}'), ("m2", "memedroid", '{"popularity": "72%(1246)"}'),
        ("m3", "memedroid", '{"popularity": "n/a"}'),
        ("i5", "imgur", '{"points": 5, "ups": 50}'), ("i6", "imgur", '{"points": 6, "ups": 3}'),
        ("bad", "reddit", '{"upvotes": "12"}'), ("trunc", "reddit", '{"upvotes": 12'),
    ]
    df = spark.createDataFrame(
        [(i, None, None, None, s, None, j, None) for i, s, j in rows],
        "id string, url string, image_path string, extension string, source string, text string, "
        "additional_data string, batch_ts timestamp")
    got = {r["id"]: (r["score"], r["eligible"]) for r in posts.score_posts(df).collect()}
    assert got["r9"] == (9, False) and got["r10"] == (10, True)
    assert got["t1"] == (1, False) and got["t2"] == (2, True)
    assert got["m1"] == (65, False) and got["m2"] == (897, True) and got["m3"] == (None, False)
    assert got["i5"] == (50, False) and got["i6"] == (3, True)
    assert got["bad"] == (None, False) and got["trunc"] == (None, False)


def test_event_times_per_source(spark):
    import datetime as dt
    # Made-up payloads; the memedroid date is the repeated autumn hour in Warsaw.
    rows = [("m", "memedroid", '{"date": "2020-10-25 02:30:00"}'), ("t", "twitter", '{"created_at": "2020-07-03 07:44:18"}'),
            ("r", "reddit", '{"date": 1587383108.9}'), ("i", "imgur", '{"datetime": 1605650350}'),
            ("x", "twitter", '{"created_at": "yesterday"}')]
    df = spark.createDataFrame(
        [(i, None, None, None, s, None, j, None) for i, s, j in rows],
        "id string, url string, image_path string, extension string, source string, text string, "
        "additional_data string, batch_ts timestamp")
    got = {r["id"]: r["event_ts"] for r in posts.score_posts(df).collect()}
    assert got["m"] == dt.datetime(2020, 10, 25, 0, 30)
    assert got["t"] == dt.datetime(2020, 7, 3, 7, 44, 18)
    assert got["r"] == dt.datetime(2020, 4, 20, 11, 45, 8)
    assert got["i"] == dt.datetime(2020, 11, 17, 21, 59, 10)
    assert got["x"] is None


def test_dedup_with_one_hot_id(spark):
    import datetime as dt
    from postlens.sources.landing import dedup_posts
    # Made-up rows: one id holds a third of all rows across batches, with payload ties.
    base = dt.datetime(2020, 1, 1)
    rows = [("hot", None, None, None, "reddit", None, f'{{"upvotes": {i % 7}}}', base + dt.timedelta(hours=i % 5))
            for i in range(3000)]
    rows += [(f"id{i}", None, None, None, "reddit", None, "{}", base) for i in range(6000)]
    df = spark.createDataFrame(rows, "id string, url string, image_path string, extension string, source string, "
                                     "text string, additional_data string, batch_ts timestamp").repartition(16)
    out = {r["id"]: r for r in dedup_posts(df).collect()}
    assert len(out) == 6001
    assert out["hot"]["batch_ts"] == base and out["hot"]["additional_data"] == '{"upvotes": 0}'


def test_texts_are_deduplicated_without_the_fields_that_cannot_change_them(spark, sf001, odd):
    for folder in (sf001, odd):
        texts, whole = posts.load_texts(spark, folder), posts.load_posts(spark, folder).select("id", "text")
        assert texts.exceptAll(whole).isEmpty() and whole.exceptAll(texts).isEmpty()
    assert "image_path" not in texts._jdf.queryExecution().executedPlan().toString()
