"""Hard-negative mining: rows of another label that score nearly as high as an anchor's positives.

Scores are exact inner products of whole numbers, by the method of the Four
Russians. For each group of eight dimensions an anchor has a table of the sums
of all subsets of its components. A vector is kept as bit planes: one byte says
which of its eight components have a given bit, and that byte looks up their sum.
A score is the sum over groups and planes, each plane counting twice the next.

The first pass finds each anchor's positives, the second the negatives whose
scores lie in the band that a positive's score sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.vector_blocks import Arrays, highest, in_blocks, meet, whole_vectors
from postlens.session import materialise

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores this many percent of the positive, at least and at most.
LOWEST, MOST = 30, 90
GROUP = 8
ANCHORS_PER_BLOCK, VECTORS_PER_BLOCK = 256, 1 << 14
# Anchors and vectors scored at once; their scores fit a core's cache.
SOME_ANCHORS, SOME_VECTORS = 64, 1024


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``table[g, byte, a]``: the sum of those of anchor ``a``'s components in group ``g`` whose bits are set in ``byte``."""
    groups = -(-anchors.shape[1] // GROUP)
    padded = np.zeros((len(anchors), groups * GROUP), anchors.dtype)
    padded[:, : anchors.shape[1]] = anchors
    parts = padded.reshape(len(anchors), groups, GROUP).transpose(1, 2, 0)
    table = np.zeros((groups, 1 << GROUP, len(anchors)), anchors.dtype)
    for bit in range(GROUP):
        half = 1 << bit
        table[:, half : 2 * half] = table[:, :half] + parts[:, [bit]]
    return table


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``planes[p, g, v]``: bit ``p`` of the components in group ``g`` of vector ``v``; the last plane is the sign."""
    bits = max(int(np.abs(vectors).max(initial=0)).bit_length(), 1) + 1
    return np.stack([np.packbits((vectors >> p) & 1 == 1, axis=1, bitorder="little").T for p in range(bits)])


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products: one row per vector, one column per anchor."""
    total = np.zeros((planes.shape[2], table.shape[2]), table.dtype)
    sums = np.empty_like(total)
    for plane in range(len(planes) - 1, -1, -1):
        for group, bytes_ in zip(table, planes[plane].astype(np.intp), strict=True):
            np.take(group, bytes_, axis=0, out=sums, mode="clip")
            total += sums
        # The sign counts as minus twice the plane below it.
        if plane == len(planes) - 1:
            np.negative(total, out=total)
        if plane:
            total *= 2
    return total


def _anchor_scores(asked: Arrays, held: Arrays):
    """Slices of anchors, each with its scores against all vectors of a block."""
    planes = held["planes"]
    bound = float(np.abs(asked["values"]).max()) * 2.0 ** len(planes) * asked["values"].shape[1]
    kind = np.int32 if bound < 2**31 else np.int64
    for first in range(0, len(asked["vec_id"]), SOME_ANCHORS):
        some = slice(first, first + SOME_ANCHORS)
        table = subset_sums(asked["values"][some].astype(kind))
        out = np.empty((table.shape[2], planes.shape[2]), kind)
        for at in range(0, planes.shape[2], SOME_VECTORS):
            out[:, at : at + SOME_VECTORS] = scores(table, planes[:, :, at : at + SOME_VECTORS]).T
        yield some, out


def _joined(found: list[Arrays]) -> Arrays:
    return {name: np.concatenate([part[name] for part in found]) for name in found[0]}


def _positives(count: int):
    def compare(asked: Arrays, held: Arrays) -> Arrays:
        found = []
        for some, score in _anchor_scores(asked, held):
            ids, labels = asked["vec_id"][some], asked["label"][some]
            allowed = (labels[:, None] == held["label"]) & (ids[:, None] != held["vec_id"])
            a, v = highest(score, held["vec_id"], count, allowed)
            found.append({"anchor_id": ids[a], "positive_id": held["vec_id"][v], "positive_score": score[a, v].astype(np.int64)})
        return _joined(found)

    return compare


def _negatives(count: int, lowest: int, most: int):
    def compare(asked: Arrays, held: Arrays) -> Arrays:
        found = []
        for some, score in _anchor_scores(asked, held):
            ids, other = asked["vec_id"][some], asked["label"][some][:, None] != held["label"]
            for place in range(asked["positive_id"].shape[1]):
                positive, goal = asked["positive_id"][some, place], asked["positive_score"][some, place]
                known = asked["known"][some] > place
                # The whole numbers n with lowest * goal <= 100 * n <= most * goal.
                low, high = -(-lowest * goal // 100), most * goal // 100
                allowed = other & (score >= low[:, None]) & (score <= high[:, None]) & known[:, None]
                a, v = highest(score, held["vec_id"], count, allowed)
                found.append({
                    "anchor_id": ids[a], "positive_id": positive[a], "negative_id": held["vec_id"][v],
                    "positive_score": goal[a], "negative_score": score[a, v].astype(np.int64),
                })
        return _joined(found)

    return compare


def _best(rows: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
    lowest: int = LOWEST, most: int = MOST, scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives in the band below the positive.

    Both inputs have ``vec_id``, ``embedding`` and ``label``. Components count
    as ``floor(scale * x)``. An anchor's positives are the ``positives`` other
    vectors of its label with the highest inner products. A positive's
    negatives are the ``negatives`` highest vectors of other labels whose
    scores are ``lowest`` to ``most`` percent of the positive's.
    Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null label or id take no part, nor do vectors that
    ``whole_vectors`` leaves out. Only vectors of equal length are compared. An
    anchor without positives, or a positive without negatives in its band, has
    no rows. Rows that repeat an id count once.
    """
    labelled = [
        whole_vectors(x.filter(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("long")), scale, "label")
        for x in (vectors, anchors)
    ]
    planes = in_blocks(
        materialise(labelled[0]), VECTORS_PER_BLOCK,
        lambda x: {"vec_id": x["vec_id"], "label": x["label"], "planes": bit_planes(x["values"])},
    )
    planes, asked = materialise(planes), materialise(labelled[1])
    near = meet(
        in_blocks(asked, ANCHORS_PER_BLOCK, lambda x: x), planes, _positives(positives),
        "anchor_id long, positive_id long, positive_score long",
    )
    chosen = _best(near, ["anchor_id"], "positive_score", "positive_id", positives)
    # At most ``positives`` rows an anchor, padded to a matrix.
    lists = chosen.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))

    def padded(name: str):
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get(F.col(f"p.{name}"), i), F.lit(0)))

    sought = asked.join(lists, asked["vec_id"] == lists["anchor_id"]).select(
        "vec_id", "label", "values", "size", F.size("p").alias("known"),
        padded("positive_id").alias("positive_id"), padded("positive_score").alias("positive_score"),
    )
    hard = meet(
        in_blocks(materialise(sought), ANCHORS_PER_BLOCK, _as_matrices(positives)), planes,
        _negatives(negatives, lowest, most),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    return _best(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _as_matrices(width: int):
    """Keep all arrays, the positives as matrices also where a block or a list has one entry."""
    names = ("positive_id", "positive_score")
    return lambda x: x | {name: x[name].reshape(-1, width) for name in names}
