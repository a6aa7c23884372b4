"""Exact top-k search by inner product over sorted lists, without random access.

Each block of vectors is kept as one list per dimension, sorted by the size of
the component. Lists are read from the top, all to the same depth. What has been
read of a vector gives its known score; the length of what has not, times the
query's length, bounds the rest. That gives every vector a lower and an upper
bound. Reading stops once few vectors have an upper bound that reaches the k-th
best lower bound; only those can still qualify, and their final scores are
resolved in whole numbers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.expressions import read_table
from postlens.llm.vector_blocks import Arrays, first_of_each, in_blocks, meet, whole_vectors
from postlens.session import materialise

NEIGHBOURS = 10
SCALE = 1024
QUERIES_PER_BLOCK, VECTORS_PER_BLOCK = 512, 1 << 14
SOME_QUERIES, SOME_PAIRS = 128, 1 << 14
# Shares of the lists after which the bounds are compared.
DEPTHS = (0.7, 0.85, 1.0)
# Reading stops when no more than this share of a block's vectors can still qualify.
FEW = 0.01


def sorted_lists(block: Arrays) -> Arrays:
    """One list per dimension: the components by falling size, and the rows that they belong to."""
    values = block["values"]
    rows = np.argsort(-np.abs(values), axis=0, kind="stable")
    return {"vec_id": block["vec_id"], "rows": rows.astype(np.int32), "components": np.take_along_axis(values, rows, 0)}


def _read(lists: Arrays, first: int, last: int) -> np.ndarray:
    """The entries of all lists from ``first`` to ``last``, at their places in a matrix of vectors."""
    out = np.zeros(lists["components"].shape)
    out[lists["rows"][first:last], np.arange(out.shape[1])] = lists["components"][first:last]
    return out


def qualifying(queries: np.ndarray, query_ids: np.ndarray, lists: Arrays, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector that may be among the query's ``k`` best."""
    asked, count = queries.astype(float), len(lists["vec_id"])
    length = np.linalg.norm(asked, axis=1)[:, None]
    whole = (lists["components"].astype(float) ** 2).sum()
    unread = np.bincount(lists["rows"].ravel(), (lists["components"].astype(float) ** 2).ravel(), count)
    known = np.where(query_ids[:, None] == lists["vec_id"], -np.inf, 0.0)
    first = 0
    for depth in DEPTHS:
        last = int(np.ceil(count * depth))
        entries = _read(lists, first, last)
        known += asked @ entries.T
        unread -= (entries**2).sum(1)
        # The small term covers what rounding may have taken from the sums.
        rest = np.sqrt(np.maximum(unread, 0) + 1e-13 * whole) * length
        lower = known - rest
        bar = np.partition(lower, -k, axis=1)[:, [-k]] if count > k else -np.inf
        inside = (known + rest >= bar) & (known > -np.inf)
        if inside.sum() <= FEW * inside.size:
            break
        first = last
    return np.nonzero(inside)


def _compare(k: int):
    def compare(asked: Arrays, lists: Arrays) -> Arrays:
        vectors = np.empty(lists["components"].shape, np.int64)
        np.put_along_axis(vectors, lists["rows"], lists["components"], 0)
        found = []
        for at in range(0, len(asked["vec_id"]), SOME_QUERIES):
            ids, queries = asked["vec_id"][at : at + SOME_QUERIES], asked["values"][at : at + SOME_QUERIES]
            q, v = qualifying(queries, ids, lists, k)
            score = np.empty(len(q), np.int64)
            for first in range(0, len(q), SOME_PAIRS):
                some = slice(first, first + SOME_PAIRS)
                score[some] = (queries[q[some]] * vectors[v[some]]).sum(1)
            best = first_of_each(q, score, lists["vec_id"][v], k)
            found.append({"query_id": ids[q[best]], "vec_id": lists["vec_id"][v[best]], "score": score[best]})
        return {name: np.concatenate([part[name] for part in found]) for name in found[0]}

    return compare


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest scores for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Components count as
    ``floor(scale * x)``, and a score is the exact inner product. A query never
    finds its own id, and ties go to the smaller id. Vectors that
    ``whole_vectors`` leaves out take no part, and only vectors of equal length
    are compared. Rows that repeat an id count once. A query without any other
    vector has no rows.
    """
    held, asked = (materialise(whole_vectors(x, scale)) for x in (vectors, queries))
    found = meet(
        in_blocks(asked, QUERIES_PER_BLOCK, lambda x: x), in_blocks(held, VECTORS_PER_BLOCK, sorted_lists),
        _compare(k), "query_id long, vec_id long, score long",
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return search(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
