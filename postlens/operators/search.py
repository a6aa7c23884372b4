"""The word index behind topic search: which posts hold a word in their text or title.

The index is stored for looking up single words. Words are dealt to shelves, one
folder each, and sorted within a shelf, so a lookup opens one folder's files and
skips most of their row groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import payload as P
from postlens.functions.sql_fragments import SCORED_POSTS_CTES, json_string
from postlens.operators.posts import load_posts
from postlens.session import work_folder

# A letter or digit of any script, then letters, combining marks and digits.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"
SHELVES = 64


def words_of(text: Column) -> Column:
    """The words of a text in order, lower-cased one by one; none for null."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), F.lower)


def title_column() -> Column:
    """The title in a post's payload, for tweets their text (needs ``with_payloads``)."""
    return F.coalesce("reddit_payload.title", "twitter_payload.text", "imgur_payload.title", "memedroid_payload.title")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def count_words(text: Column, title: Column) -> Column:
    """Each word of one post once, with its occurrences among the words of text and title; null without words.

    Counted within the post's row, so that no task holds the words of many posts at once. Equal words are neighbours
    after sorting, those of the title last; each run of them is one entry.
    """
    marked = F.concat(F.transform(text, lambda w: F.struct(w.alias("word"), F.lit(False).alias("title"))),
                      F.transform(title, lambda w: F.struct(w.alias("word"), F.lit(True).alias("title"))))

    def entries(words: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1),
                          lambda i: ~F.get(words, i - 1)["word"].eqNullSafe(F.get(words, i)["word"]))
        return F.when(F.size(words) > 0, _once(starts, lambda at: F.transform(at, lambda start, n: entry(words, at, start, n))))

    def entry(words: Column, starts: Column, start: Column, n: Column) -> Column:
        length = F.coalesce(F.get(starts, n + 1), F.size(words)) - start
        in_title = F.size(F.filter(F.slice(words, start + 1, length), lambda w: w["title"]))
        return F.struct(F.get(words, start)["word"].alias("word"), (length - in_title).cast("bigint").alias("in_text"),
                        in_title.cast("bigint").alias("in_title"))

    return _once(F.sort_array(marked), entries)


def index_words(posts: DataFrame) -> DataFrame:
    """One row per word and post with the word's occurrences in text and title, and the number of posts that hold it.

    ``posts`` holds each id once.
    """
    texts = P.with_payloads(posts).select("id", words_of(F.col("text")).alias("text"), words_of(title_column()).alias("title"))
    counts = texts.select("id", F.inline(count_words(F.col("text"), F.col("title"))))
    # Counted apart and joined back: a window would gather a frequent word's posts in one task.
    held = texts.select(F.explode(F.array_distinct(F.concat("text", "title"))).alias("word"))
    totals = held.groupBy("word").agg(F.count(F.lit(1)).alias("posts"))
    return counts.join(totals, "word").select("word", "id", "in_text", "in_title", "posts")


def shelf_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHELVES)).cast("int")


def write_index(index: DataFrame, path: str) -> None:
    """Store an index; a frequent word may span several files of its shelf."""
    shelved = index.withColumn("shelf", shelf_of(F.col("word")))
    (shelved.repartitionByRange("shelf", "word", "id").sortWithinPartitions("shelf", "word", "id")
     .write.mode("errorifexists").partitionBy("shelf").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    schema = "word string, id string, in_text bigint, in_title bigint, posts bigint, shelf int"
    return spark.read.schema(schema).parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The posts that hold a word, in any case, from a stored index."""
    wanted = F.lower(F.lit(word))
    # The shelf is worked out first, so that the scan can skip the other folders.
    shelf = spark.range(1).select(shelf_of(wanted)).first()[0]
    return read_index(spark, path).filter((F.col("shelf") == shelf) & (F.col("word") == wanted)).drop("shelf")


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """The word index of all posts, written for lookups of single words."""
    path = work_folder(spark, "search_index")
    write_index(index_words(load_posts(spark, folder)), path)
    return read_index(spark, path).drop("shelf")


SEARCH_INDEX_SQL = f"""WITH {SCORED_POSTS_CTES},
titled AS (
  SELECT id, text, CASE WHEN source IN ('reddit', 'imgur', 'memedroid') THEN {json_string("title")}
                        WHEN source = 'twitter' THEN {json_string("text")} END AS title
  FROM parsed
),
words AS (
  SELECT id, lower(unnest(regexp_extract_all(text, '{WORD}'))) AS word, 1 AS in_text, 0 AS in_title FROM titled
  UNION ALL SELECT id, lower(unnest(regexp_extract_all(title, '{WORD}'))), 0, 1 FROM titled
),
counts AS (
  SELECT word, id, CAST(sum(in_text) AS BIGINT) AS in_text, CAST(sum(in_title) AS BIGINT) AS in_title FROM words GROUP BY word, id
)
SELECT word, id, in_text, in_title, count(*) OVER (PARTITION BY word) AS posts FROM counts"""
