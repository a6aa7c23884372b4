"""Line deduplication: lines found in several documents stay only in the first.

Lines are compared by a hash of their normalised form. Each document sends a
line's hash once, so the count per hash is a count of documents and Spark
combines the copies of a frequent line before the shuffle. Only hashes and
positions are joined; whole texts move once, when the lines are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.expressions import lower_ascii, read_table, strip_spaces

MIN_DOCUMENTS = 2
MIN_CHARS = 10


def _hashes(line: Column) -> Column:
    """128 bits over the line with A to Z lower-cased.

    ``lower`` also changes letters outside ASCII, so those enter the hash as
    they are; only the two letters it turns into ASCII ones need ``translate``.
    """
    other = F.when(F.octet_length(line) == F.length(line), F.lit("")).otherwise(
        F.regexp_replace(line, r"[\x00-\x7F]+", "")
    )
    low = F.when(other.rlike("[\u0130\u212A]"), lower_ascii(line)).otherwise(F.lower(line))
    return F.struct(F.xxhash64(low, other).alias("a"), F.xxhash64(F.lit(1), low, other).alias("b"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def deduplicate_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Drop lines held by ``min_documents`` documents or more, except in the smallest ``doc_id`` holding them.

    Returns one row per input row: ``row`` (the input columns as a struct),
    ``n_lines`` before dropping, ``n_dropped`` and ``kept``, the remaining text.
    A line's key is the line stripped of white space with A to Z lower-cased;
    shorter keys than ``min_chars`` always stay. A null text counts as one
    empty line. Rows that share a ``doc_id`` are one document. Rows without a
    ``doc_id`` keep all their lines and do not count for others.
    """
    known = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("at", "line")
    )
    bare = known.select("doc_id", "version", "at", strip_spaces(F.col("line")).alias("line"))
    keyed = bare.filter(F.length("line") >= min_chars).select(
        "doc_id", "version", "at", _hashes(F.col("line")).alias("key")
    )
    shared = (
        keyed.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("documents"))
        .filter(F.col("documents") >= min_documents)
    )
    drops = (
        keyed.join(shared, "key")
        .filter(F.col("doc_id") > F.col("first"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("at").alias("drops"))
    )
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(
        drops, (F.col("row.doc_id") == drops["doc_id"]) & (F.xxhash64("row.text") == drops["version"]), "left"
    )
    lines = _lines(F.col("row.text"))
    left = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drops"), lambda i: F.get("lines", i)
    )
    return joined.select("row", "drops", lines.alias("lines")).select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("drops").isNull(), 0).otherwise(F.size("drops")).cast("long").alias("n_dropped"),
        F.when(F.col("drops").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(F.array_join(left, "\n")).alias("kept"),
    )


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, dropped lines and the digest of the text that remains."""
    kept = deduplicate_lines(read_table(spark, folder, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
