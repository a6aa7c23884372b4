"""Vectors of whole numbers in blocks: a set of queries meets all vectors block by block.

A block is one row that holds the arrays of some thousand vectors. Each block of
queries is joined with each block of vectors, so a task holds one block of each
and the work divides into even parts, whatever the number of queries or vectors.
"""

from __future__ import annotations

import io
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Arrays = dict[str, np.ndarray]


def whole_vectors(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id``, ``others``, ``size`` and ``values``, the components as ``floor(scale * x)``; one row per ``vec_id``.

    Rows without an id, and vectors that are null, empty or hold null or
    non-finite components, take no part. Neither do vectors with components so
    large that an inner product might not fit a long. Of rows that repeat an
    id, the least counts.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    largest = F.sqrt(F.lit(2.0**56) / F.greatest(F.size("embedding"), F.lit(1)))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < largest, F.lit(False)))
    usable = vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fits)
    row = F.struct(*others, scaled.alias("values"))
    return (
        usable.select(F.col("vec_id").cast("long"), row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
        .select("vec_id", "row.*", F.size("row.values").alias("size"))
    )


def to_bytes(arrays: Arrays) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def from_bytes(data: bytes) -> Arrays:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def in_blocks(vectors: DataFrame, rows: int, encode: Callable[[Arrays], Arrays]) -> DataFrame:
    """One row per block of about ``rows`` vectors of one ``size``: ``size``, ``block``, ``blocks`` (their number) and ``data``.

    ``encode`` turns the columns of a block into the arrays to keep. ``values``
    comes as a matrix, and rows come by rising ``vec_id``.
    """
    blocks = max(1, -(-vectors.count() // rows))

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("vec_id")
        columns = {}
        for name in table.column_names:
            column = table[name].combine_chunks()
            while pa.types.is_list(column.type):
                column = column.flatten()
            columns[name] = column.to_numpy(zero_copy_only=False)
            if len(columns[name]) != len(table):
                columns[name] = columns[name].reshape(len(table), -1)
        size, block = int(columns.pop("size")[0]), int(columns.pop("block")[0])
        columns["values"] = columns["values"].reshape(len(table), size)
        return pa.table({"size": pa.array([size], pa.int32()), "block": pa.array([block], pa.int64()), "data": [to_bytes(encode(columns))]})

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    packed = dealt.groupBy("size", "block").applyInArrow(pack, "size int, block long, data binary")
    return packed.withColumn("blocks", F.lit(blocks).cast("long"))


def meet(queries: DataFrame, vectors: DataFrame, compare: Callable[[Arrays, Arrays], Arrays], schema: str) -> DataFrame:
    """The rows that ``compare`` returns for each block of queries with each block of vectors of the same ``size``."""
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("other") - 1))

    def exploded(own: DataFrame, other: DataFrame, own_name: str, other_name: str, data: str) -> DataFrame:
        number = other.groupBy("size").agg(F.max("blocks").alias("other"))
        return own.join(number, "size").select("size", F.col("block").alias(own_name), every.alias(other_name), F.col("data").alias(data))

    pairs = exploded(queries, vectors, "q", "v", "asked").join(exploded(vectors, queries, "v", "q", "held"), ["size", "q", "v"])

    def run(table: pa.Table) -> pa.Table:
        found = compare(from_bytes(table["asked"][0].as_py()), from_bytes(table["held"][0].as_py()))
        return pa.table(found)

    return pairs.groupBy("size", "q", "v").applyInArrow(run, schema)


def first_of_each(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` entries of each group with the highest scores, best first; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def highest(scores: np.ndarray, ids: np.ndarray, k: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores in each row of a matrix, best first; ties go to the smaller id."""
    lowest = np.iinfo(scores.dtype).min
    masked = np.where(allowed, scores, lowest)
    if masked.shape[1] > k:
        bar = np.partition(masked, -k, axis=1)[:, [-k]]
        allowed = allowed & (masked >= bar)
    row, column = np.nonzero(allowed)
    best = first_of_each(row, scores[row, column].astype(np.int64), ids[column], k)
    return row[best], column[best]
