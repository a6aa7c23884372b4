"""Packing of tokenised texts into fixed windows: concatenate all tokens and cut.

The first pass tokenises each text once and writes the tokens with their
offset inside the task's own partition. A prefix sum over the partitions'
totals turns those into offsets in one long row of tokens. The second pass
cuts that row into windows: each document knows its offset, so it finds its
own pieces without a shuffle, and only the last window needs padding.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.expressions import read_table
from postlens.session import work_folder

WINDOW = 2048
END_OF_TEXT = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(ranks_file: str):
    """Byte-level BPE from a file of ``token rank`` lines.

    The vocabulary's JSON file beside it, of the same name, lists the added
    tokens, such as ``<|endoftext|>``; their strings become one token each.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as vocabulary:
        added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


class TextEncoder:
    """Token ids of any text.

    The fast encoder gives up on texts with very long runs of blanks; those go
    to the ``tokenizers`` library, which gives the same ids at a quarter of the speed.
    """

    def __init__(self, ranks_file: str):
        self.fast, self.vocabulary, self.thorough = load_encoder(ranks_file), os.path.splitext(ranks_file)[0] + ".json", None

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            if self.thorough is None:
                from tokenizers import Tokenizer

                self.thorough = Tokenizer.from_file(self.vocabulary)
            return self.thorough.encode(text, add_special_tokens=False).ids


def tokenise(docs: DataFrame, ranks_file: str, end_id: int = END_OF_TEXT) -> DataFrame:
    """``doc_id``, ``ids`` (unsigned 32-bit little-endian, ``end_id`` last), ``part`` and ``start`` in that part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = TextEncoder(ranks_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                rows.append(np.array([*encoder.encode(text or ""), end_id], "<u4").tobytes())
            lengths = np.array([len(ids) // 4 for ids in rows], np.int64)
            starts = start + np.cumsum(lengths) - lengths
            start += int(lengths.sum())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(rows, pa.binary()), pa.array([part] * len(rows), pa.int64()), pa.array(starts)],
                ["doc_id", "ids", "part", "start"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary, part long, start long"
    )


def pack(docs: DataFrame, ranks_file: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack all texts into windows of ``window`` tokens; one row per piece of a document.

    Returns ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence. Every token lies in exactly one piece. A null or empty text is
    its end token alone; repeated rows and rows without a ``doc_id`` are packed
    like any other. A text may have up to 500 million tokens, what one row holds.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "tokens")
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    tokenise(docs, ranks_file).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.schema("doc_id long, ids binary, part long, start long").parquet(folder)
    tokens = tokens.withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long"))
    totals = tokens.groupBy("part").agg(F.max(F.col("start") + F.col("doc_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each task of the first pass.
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("start"))
    first, last = F.expr(f"at div {window}"), F.expr(f"(at + doc_tokens - 1) div {window}")

    def piece(sequence):
        start = F.greatest(sequence * window - F.col("at"), F.lit(0))
        length = F.least((sequence + 1) * window - F.col("at"), F.col("doc_tokens")) - start
        ids = F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(
            "doc_id", start.alias("start"), length.alias("length"), ids.alias("ids"), "doc_tokens",
            sequence.alias("sequence_id"), (F.col("at") + start - sequence * window).alias("offset"),
        )

    return placed.select(F.inline(F.transform(F.sequence(first, last), piece)))


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` in order and the ``doc_ids`` they come from."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", F.hex("ids").alias("ids"))))
    return pieces.groupBy("sequence_id").agg(ordered.alias("p")).select(
        "sequence_id", F.unhex(F.array_join("p.ids", "")).alias("ids"), F.col("p.doc_id").alias("doc_ids")
    )


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens went, with a checksum per piece."""
    return pack(read_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
