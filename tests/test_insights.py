"""Search, history, trends, pictures, engagement and the lasting serving tables against SQL and hand-written rows."""

import base64
import datetime as dt
import json

import pytest

from postlens.operators import engagement, history, pictures, search, trends
POST = ("id string, url string, image_path string, extension string, source string, text string, additional_data string, "
        "batch_ts timestamp")


def hour(n: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, 6 + n // 24, n % 24, minute)


def post(spark, rows):
    return spark.createDataFrame(rows, POST)


def test_index_counts_words_of_text_and_title(spark, tmp_path):
    # Made-up posts; the second one's payload is cut off, so it has no title.
    rows = [("a", None, None, None, "reddit", "Me_irl, ME!", json.dumps({"title": "Café 24"}), None),
            ("b", None, None, None, "reddit", "me ’n Ко́т", '{"title": "lost', None), ("c", None, None, None, None, None, None, None)]
    path = str(tmp_path / "index")
    search.write_index(search.index_words(post(spark, rows)), path)
    found = {(r.word, r.id): (r.in_text, r.in_title, r.posts) for r in search.read_index(spark, path).collect()}
    assert found == {("me", "a"): (2, 0, 2), ("irl", "a"): (1, 0, 1), ("café", "a"): (0, 1, 1), ("24", "a"): (0, 1, 1),
                     ("me", "b"): (1, 0, 2), ("n", "b"): (1, 0, 1), ("ко́т", "b"): (1, 0, 1)}
    assert {r.id for r in search.look_up(spark, path, "ME").collect()} == {"a", "b"}


def test_a_lookup_reads_one_shelf(spark, tmp_path):
    words = spark.range(3000).selectExpr(
        "concat('w', id) AS word", "'p' AS id", "1L AS in_text", "0L AS in_title", "1L AS posts")
    path = str(tmp_path / "index")
    search.write_index(words, path)
    found = search.look_up(spark, path, "w17")
    assert [r.word for r in found.collect()] == ["w17"]
    files = spark.read.parquet(path).inputFiles()
    shelf = {f.split("/shelf=")[1].split("/")[0] for f in found.select("*", "_metadata.file_path").select("file_path").toPandas().file_path}
    assert len(shelf) == 1 and len(files) >= search.SHELVES
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shelf" in plan and "EqualTo(word,w17)" in plan


def test_versions_follow_changes(spark):
    def row(i, text, at, extra=None):
        return (i, None, None, None, "imgur", text, extra, at)
    rows = [row("a", "x", hour(1)), row("a", "x", hour(2)), row("a", None, hour(3)), row("a", None, hour(5)), row("a", "x", hour(6)),
            row("a", "z", hour(6), "{}"), row("b", "only", hour(2)), row(None, "x", hour(1)), row("c", "x", None)]
    dated, left_out = history.split_dated(post(spark, rows))
    found = sorted((r.id, r.version, r.valid_from, r.valid_to, r.text) for r in history.versions_of(dated).collect())
    assert found == [("a", 1, hour(1), hour(3), "x"), ("a", 2, hour(3), hour(6), None), ("a", 3, hour(6), None, "z"),
                     ("b", 1, hour(2), None, "only")]
    assert {r.reason for r in left_out.collect()} == {"null_id", "no_batch_time"}


def test_arrival_centiles_example(spark):
    rows = [("a", "twitter", 10, hour(1)), ("b", "twitter", 20, hour(1)), ("c", "twitter", 20, hour(2)), ("d", "twitter", 5, hour(2))]
    scored = spark.createDataFrame(
        [(i, s, n, at, True, None, None, None) for i, s, n, at in rows],
        "id string, source string, score bigint, batch_ts timestamp, eligible boolean, url string, image_path string, event_ts timestamp")
    found = {r.id: (r.arrival_centile, r.final_centile) for r in history.backtest(scored).collect()}
    assert found == {"a": (None, 0.5), "b": (None, 0.75), "c": (0.5, 1.0), "d": (0.0, 0.25)}


def test_captions_travel_between_sources(spark):
    rows = [("r", "reddit", " Oh  NO", hour(10)), ("i", "imgur", "oh no", hour(10, 5)), ("j", "imgur", "oh\tno", hour(11)),
            ("x", "reddit", "alone", hour(1)), ("y", "imgur", " ", hour(1)), ("z", "reddit", " ", hour(1))]
    found = trends.spread_of(spark.createDataFrame(rows, "id string, source string, text string, event_ts timestamp")).collect()
    assert {(r.caption, r.source, r.posts, r.first_id, r.arrival, r.lag_seconds) for r in found} == {
        ("oh no", "reddit", 1, "r", 1, 0), ("oh no", "imgur", 2, "i", 2, 300)}


def test_untagged_posts_borrow_tags(spark):
    rows = [("r", "reddit", "Oh no", "{}"), ("a", "memedroid", "oh  NO", '{"tags": {"tag1": "Cats", "tag2": "dogs"}}'),
            ("b", "memedroid", "oh no", '{"tags": {"tag1": "cats", "tag2": "CATS!"}}'), ("s", "reddit", "other", "{}")]
    found = trends.lent_tags(spark.createDataFrame(rows, "id string, source string, text string, additional_data string")).collect()
    assert {tuple(r) for r in found} == {("r", "reddit", "cats", 2, 1.0), ("r", "reddit", "dogs", 1, 0.5)}


def test_gaps_include_silent_sources_and_ends(spark):
    posts = spark.createDataFrame([("reddit", hour(9, 10)), ("reddit", hour(9, 50)), ("reddit", hour(12)), ("imgur", hour(11)),
                                   ("twitter", None)], "source string, event_ts timestamp")
    found = {tuple(r) for r in trends.gaps_of(posts).collect()}
    assert found == {("reddit", hour(10), hour(12), 2), ("imgur", hour(9), hour(11), 2), ("imgur", hour(12), hour(13), 1),
                     ("twitter", hour(9), hour(13), 4), ("memedroid", hour(9), hour(13), 4)}
    assert trends.gaps_of(posts.filter("event_ts IS NULL")).count() == 0


def test_pictures_are_recognised_once(spark):
    png, gif = b"\x89PNG\r\n\x1a\nabc", b"GIF89a..."
    files = [("images/a.jpg", png), ("images/b.png", png), ("images/c.x.gif", gif), ("images/d.png", b"<html>"), ("images/e.png", b"")]
    images = spark.createDataFrame([(p, base64.b64encode(b).decode(), hour(i)) for i, (p, b) in enumerate(files)]
                                   + [("f.png", None, hour(9)), ("g.png", "no base64!", hour(9))],
                                   "image_path string, content string, stored_at timestamp")
    # Made-up responses: c was answered and then failed; a's copy b has no answer either.
    answers = spark.createDataFrame([("c", "{}", hour(1)), ("c", '{"error": 1}', hour(2)), ("a", "{'x': 1}", hour(1))],
                                    "image_id string, response string, processed_at timestamp")
    queue, others = pictures.queue_of(images, answers)
    assert {tuple(r) for r in queue.collect()} == {("images/a.jpg", "png", 11, 2, hour(0)), ("images/c.x.gif", "gif", 9, 1, hour(2))}
    assert {(r.image_path[-5:], r.reason) for r in others.collect()} == {
        ("d.png", "no_image"), ("e.png", "empty"), ("f.png", "no_content"), ("g.png", "no_content")}


def test_opens_count_after_a_showing_in_the_same_session(spark):
    requests = spark.createDataFrame(
        [(1, hour(1), "s", "detail", "m"), (2, hour(2), "s", "index", None), (3, hour(3), "s", "detail", "m"), (4, hour(3), "t", "detail", "m"),
         (5, hour(4), "s", "index", None), (6, hour(5), "s", "detail", "gone")],
        "request_id bigint, requested_at timestamp, session_id string, view string, meme_id string")
    pages = spark.createDataFrame([(2, "m"), (5, "m"), (5, "n")], "request_id bigint, meme_id string")
    view = spark.createDataFrame([("m", "reddit", "c"), ("n", "imgur", None), ("o", "imgur", None)], "meme_id string, source string, cluster string")
    found = {tuple(r) for r in engagement.engagement_of(requests, view, pages).collect()}
    assert found == {("m", "reddit", "c", 2, 1, 3, 1), ("n", "imgur", None, 1, 1, 0, 0), ("o", "imgur", None, 0, 0, 0, 0)}


def test_words_are_counted_within_their_post(spark):
    # Made-up captions.
    posts = spark.createDataFrame([("a", "reddit", "Me_irl, ME!", '{"title": "Café 24 me"}'), ("b", "reddit", None, '{"title": "cat CAT"}'),
                                   ("c", "reddit", "dog cat dog", None), ("d", "reddit", "?!", None)],
                                  "id string, source string, text string, additional_data string")
    index = search.index_words(posts)
    assert {tuple(r) for r in index.select("word", "id", "in_text", "in_title", "posts").collect()} == {
        ("me", "a", 2, 1, 1), ("irl", "a", 1, 0, 1), ("café", "a", 0, 1, 1), ("24", "a", 0, 1, 1),
        ("cat", "b", 0, 2, 2), ("cat", "c", 1, 0, 2), ("dog", "c", 2, 0, 1)}
    # The only aggregate counts the posts of each word: none holds the words of many posts.
    plan = index._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1
