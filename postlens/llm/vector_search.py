"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A vector is rotated and reduced to the signs of its components plus two
scalars: its length and how well the signs represent it. They give an
estimate of any inner product with a bound on its error. The likeliest
vectors are compared in full first; after them, only those whose upper bound
reaches the k-th best score so far.

Every vector is encoded once and kept in blocks beside its code. Blocks of
queries meet them one by one; each meeting returns its k best, so results stay
small.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.expressions import read_table
from postlens.llm.vector_blocks import Arrays, first_of_each, in_blocks, meet
from postlens.session import materialise

NEIGHBOURS = 20
QUERIES_PER_BLOCK, VECTORS_PER_BLOCK = 1024, 1 << 13
SOME_QUERIES, SOME_PAIRS = 256, 1 << 14
# Standard deviations of the estimate's error that the bounds allow for.
CONFIDENCE = 1.9


@cache
def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray) -> Arrays:
    """Packed signs of the rotated vectors, their lengths, and the cosine between each and its signs.

    Vectors are scaled before they are squared, so very long ones count as well.
    """
    largest = np.abs(vectors).max(1, keepdims=True)
    rotated = (vectors / largest).astype(np.float32) @ rotation(vectors.shape[1])
    length = np.linalg.norm(rotated, axis=1)
    fit = np.abs(rotated).sum(1) / (length * np.sqrt(rotated.shape[1]))
    return {"bits": np.packbits(rotated > 0, axis=1), "length": length * largest[:, 0].astype(float), "fit": fit}


def estimate(queries: np.ndarray, codes: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of queries of length 1 (rows) with coded vectors, and the bound on each error."""
    size = queries.shape[1]
    signs = (np.unpackbits(codes["bits"], axis=1, count=size).astype(np.float32) * 2 - 1) / np.sqrt(np.float32(size))
    length, fit = codes["length"], codes["fit"]
    error = CONFIDENCE * length * np.sqrt(np.maximum(1 - fit**2, 0) / (fit**2 * max(size - 1, 1)))
    return (queries.astype(np.float32) @ rotation(size) @ signs.T) * (length / fit), error


def _compare(k: int):
    def compare(asked: Arrays, held: Arrays) -> Arrays:
        """The ``k`` nearest vectors of one block for each query, by the exact inner product in double precision."""
        ids, vectors, found = held["vec_id"], held["values"], []
        for at in range(0, len(asked["vec_id"]), SOME_QUERIES):
            queries, query_ids = asked["values"][at : at + SOME_QUERIES], asked["vec_id"][at : at + SOME_QUERIES]
            largest = np.abs(queries).max(1, keepdims=True)
            unit = queries / largest
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            guess, error = estimate(unit, held)
            guess[query_ids[:, None] == ids] = -np.inf
            bar = np.full((len(unit), 1), -np.inf)
            if len(ids) > 2 * k:
                # The true k-th best score among the likeliest vectors; the answer cannot be worse.
                likely = np.argpartition(guess, -2 * k, axis=1)[:, -2 * k :]
                scores = np.einsum("qd,qnd->qn", unit, vectors[likely])
                scores[np.isneginf(np.take_along_axis(guess, likely, 1))] = -np.inf
                bar = np.partition(scores, -k, axis=1)[:, [-k]]
            q, v = np.nonzero((guess + error >= np.where(np.isinf(bar), bar, bar - 1e-9 * np.abs(bar))) & (guess > -np.inf))
            score = np.empty(len(q))
            for first in range(0, len(q), SOME_PAIRS):
                some = slice(first, first + SOME_PAIRS)
                score[some] = (queries[q[some]] * vectors[v[some]]).sum(1)
            best = first_of_each(q, score, ids[v], k)
            found.append({"query_id": query_ids[q[best]], "vec_id": ids[v[best]], "score": score[best]})
        return {name: np.concatenate([part[name] for part in found]) for name in found[0]}

    return compare


def usable(vector: Column) -> Column:
    """No null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``; a query never finds its own
    id, and ties go to the smaller id. Rows without an id, and vectors that are
    null, zero or hold null or non-finite components, take no part. Only
    vectors of the same length as the query's are compared. Rows that repeat
    an id count once.
    """
    held, asked = (
        materialise(
            x.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("values"), F.size("embedding").alias("size"))
            .dropDuplicates(["vec_id"])
        )
        for x in (vectors, queries)
    )
    coded = in_blocks(held, VECTORS_PER_BLOCK, lambda x: x | encode(x["values"]))
    found = meet(in_blocks(asked, QUERIES_PER_BLOCK, lambda x: x), coded, _compare(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return search(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
