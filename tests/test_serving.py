"""Serving loads, dashboard figures and feed queries against their DuckDB statements."""

import datetime as dt

import pytest

from postlens.operators import dashboard, feed, serving
from tests.conftest import assert_same_rows


def _cases(*modules):
    out = []
    for module in modules:
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and hasattr(module, name[:-4].lower()):
                out.append(pytest.param(getattr(module, name[:-4].lower()), getattr(module, name),
                                        id=name[:-4].lower()))
    return out


CASES = _cases(serving, dashboard, feed)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def _submissions(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, endpoint string, body string")


def test_first_write_wins_and_orphans(spark):
    t = [dt.datetime(2020, 1, 1, 0, m) for m in range(6)]
    # Made-up API records: a post announced twice, early and late scores, an orphan, a bad timestamp,
    # an unseen source and a body that is not an object.
    subs = _submissions(spark, [
        (1, t[1], "memes", '{"id": "a", "url": "u", "image_path": "p", "source": "reddit", "meme_timestamp": "10"}'),
        (2, t[2], "memes", '{"id": "a", "url": "u2", "image_path": "p", "source": "reddit", "meme_timestamp": "20"}'),
        (3, t[0], "memes_scores", '{"id": "a", "upvotes": "5", "upvotes_centile": "0.5"}'),
        (4, t[3], "memes_scores", '{"id": "a", "upvotes": "7", "upvotes_centile": "0.7"}'),
        (5, t[4], "memes_scores", '{"id": "a", "upvotes": "9", "upvotes_centile": "0.9"}'),
        (6, t[5], "memes_scores", '{"id": "zz", "upvotes": "9", "upvotes_centile": "0.9"}'),
        (7, t[5], "memes", '{"id": "b", "url": "u", "image_path": "p", "source": "ninegag", "meme_timestamp": "x"}'),
        (8, t[5], "memes", '{"id": "c", "url": "u", "image_path": "p", "source": "ninegag", "meme_timestamp": "1"}'),
        (9, t[5], "memes", '[1, 2]'),
    ])
    sources = spark.createDataFrame([(1, "reddit"), (2, "twitter")], "source_id bigint, name string")
    store = serving.ServingStore(subs, sources)
    posts = {r["meme_id"]: r for r in store.posts.collect()}
    assert posts["a"]["url"] == "u" and posts["c"]["source_id"] == 3 and "b" not in posts
    assert [(r["upvotes"], r["upvotes_centile"]) for r in store.scores.collect()] == [(7, 0.7)]
    reasons = {r["request_id"]: r["reason"] for r in store.rejects().collect()}
    assert reasons == {2: "duplicate", 3: "orphan", 5: "duplicate", 6: "orphan", 7: "bad_value", 9: "bad_body"}
    upserted = {r["meme_id"]: (r["upvotes"], r["replaced"])
                for r in serving.upsert_scores_from(subs, store.posts_full).collect()}
    assert upserted == {"a": (9, True)}


def test_page_rules(spark):
    # 31 made-up scored posts; pages 'x', 2, 0 and 99 give pages 1, 2, 3 and 3.
    view = spark.createDataFrame(
        [(f"m{i:02d}", "u", "p", "reddit", dt.datetime(2020, 1, 1) + dt.timedelta(hours=i), 1, 0.5, "c")
         for i in range(31)],
        "meme_id string, url string, image_path string, source string, meme_datetime timestamp, upvotes bigint, "
        "upvotes_centile double, cluster string")
    sources = spark.createDataFrame([(1, "reddit")], "source_id bigint, name string")
    reqs = spark.createDataFrame(
        [(i, "index", None, None, None, None, p) for i, p in enumerate(["x", "2", "0", "99", None])],
        "request_id bigint, view string, category string, source string, min_vf string, sort string, page string")
    got = feed.pages_of(reqs, view, sources).collect()
    pages = {}
    for r in got:
        pages.setdefault(r["request_id"], set()).add((r["page"], r["num_pages"]))
    assert pages == {0: {(1, 3)}, 1: {(2, 3)}, 2: {(3, 3)}, 3: {(3, 3)}, 4: {(1, 3)}}
    last = [r for r in got if r["request_id"] == 2]
    assert len(last) == 1 and last[0]["meme_id"] == "m00"


def test_pages_across_blocks_match_sql(spark, sf001):
    # Blocks of 20 posts, so that pages begin, end and cross them at every threshold.
    store = serving.ServingStore.read(spark, sf001)
    requests = spark.read.parquet(f"{sf001}/web_requests.parquet")
    assert_same_rows(feed.pages_of(requests, store.view(), store.sources, block_posts=20), feed.FEED_PAGES_SQL, sf001)


def test_unscored_posts_never_show(spark):
    view = spark.createDataFrame(
        [("a", "u", "p", "reddit", dt.datetime(2020, 1, 1), None, None, None)],
        "meme_id string, url string, image_path string, source string, meme_datetime timestamp, upvotes bigint, "
        "upvotes_centile double, cluster string")
    sources = spark.createDataFrame([(1, "reddit")], "source_id bigint, name string")
    reqs = spark.createDataFrame([(1, "index", None, None, "0", None, "1")],
                                 "request_id bigint, view string, category string, source string, min_vf string, "
                                 "sort string, page string")
    assert feed.pages_of(reqs, view, sources).count() == 0


def test_hourly_average_divides_by_all_days(spark):
    view = spark.createDataFrame(
        [("a", "A", dt.datetime(2020, 1, 1, 9)), ("b", "A", dt.datetime(2020, 1, 1, 9)),
         ("c", "B", dt.datetime(2020, 1, 2, 10))], "meme_id string, source string, meme_datetime timestamp")
    got = {(r["source"], r["hour"]): r["average"] for r in dashboard.hourly_source_average_of(view).collect()}
    assert got[("A", 9)] == 1.0 and got[("B", 10)] == 0.5
