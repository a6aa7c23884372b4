"""The corpus pipeline: from raw documents to packed training tokens.

Each stage is a function of (spark, docs, folder) that returns a DataFrame;
``run`` writes a stage's result as Parquet and hands the written table to the
next, so a lost executor costs at most the running stage. All stages but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.expressions import read_table
from postlens.llm.jaccard_join import similar_documents
from postlens.llm.line_dedup import deduplicate_lines
from postlens.llm.passage_dedup import remove_repeated_passages
from postlens.llm.quality_rules import keep_good
from postlens.llm.token_packing import pack
from postlens.session import work_folder


def _with_text(docs: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """``columns`` of ``docs`` with a new text, and its length where the table keeps one."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a line that several documents hold only in the first of them."""
    kept = deduplicate_lines(docs).select("row.*", F.col("kept").alias("__kept"))
    return _with_text(kept, docs.columns, F.col("__kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    others = similar_documents(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that a document with a smaller id also holds; a character cut in half goes as a whole."""
    kept = remove_repeated_passages(docs, whole_characters=True).select("doc_id", F.col("kept").cast("string").alias("__kept"))
    joined = docs.filter("doc_id IS NOT NULL").drop("text").join(kept.dropDuplicates(["doc_id"]), "doc_id")
    return _with_text(joined, docs.columns, F.col("__kept")).union(docs.filter("doc_id IS NULL"))


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the tokens of all documents into training sequences; one row per piece of a document."""
    return pack(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_folder(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
