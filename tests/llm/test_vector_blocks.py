"""Hard negatives and exact search against brute force, on small rows made here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import hard_negatives, sorted_lists

SCHEMA = "vec_id long, embedding array<float>, label int, score string, values int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: random ones, many copies, ties, repeated rows, other lengths and unusable ones."""
    random = np.random.default_rng(3)
    made = [(i, random.normal(size=12).tolist(), i % 3) for i in range(150)]
    made += [(i, made[7][1], i % 3) for i in range(150, 190)]
    made += [(200, [1.0, 2.0], 0), (201, [2.0, 1.0], 0), (202, [1.0, 1.0], 1), (203, [0.0] * 12, 1), (204, made[5][1], None)]
    made += [(210, None, 1), (211, [], 1), (212, [None] + [1.0] * 11, 1), (213, [math.nan] * 12, 1), (214, [math.inf] * 12, 1), (None, made[3][1], 1)]
    made += [made[9], made[9]]
    return [(i, v, label, "x", i) for i, v, label in made]


def whole(rows, scale, labelled):
    out = {}
    for i, vector, label, *_ in rows:
        if i is None or not vector or any(x is None or not math.isfinite(x) for x in vector) or (labelled and label is None):
            continue
        out[i] = ([math.floor(scale * float(np.float32(x))) for x in vector], label)
    return out


def ranked(query, wanted, candidates):
    same = [(i, v) for i, (v, _) in candidates.items() if i != query and len(v) == len(wanted)]
    return sorted(((sum(a * b for a, b in zip(wanted, v, strict=True)), i) for i, v in same), key=lambda x: (-x[0], x[1]))


@pytest.mark.parametrize("per_block", [20, 1 << 14])
def test_exact_search_matches_brute_force(spark, rows, monkeypatch, per_block):
    monkeypatch.setattr(sorted_lists, "VECTORS_PER_BLOCK", per_block)
    monkeypatch.setattr(sorted_lists, "QUERIES_PER_BLOCK", per_block)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = sorted_lists.search(vectors, vectors.filter("vec_id % 5 = 0"), k=4).collect()
    known = whole(rows, 1024, labelled=False)
    expected = {
        (q, rank, i, score) for q, (v, _) in known.items() if q % 5 == 0
        for rank, (score, i) in enumerate(ranked(q, v, known)[:4], 1)
    }
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("per_block", [20, 1 << 14])
def test_hard_negatives_match_brute_force(spark, rows, monkeypatch, per_block):
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_BLOCK", per_block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", per_block)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine(vectors, vectors.filter("vec_id % 5 = 0"), positives=3, negatives=4).collect()
    known = whole(rows, 256, labelled=True)
    expected = set()
    for anchor, (vector, label) in known.items():
        if anchor % 5:
            continue
        scored = ranked(anchor, vector, known)
        for goal, positive in [x for x in scored if known[x[1]][1] == label][:3]:
            band = [x for x in scored if known[x[1]][1] != label and 30 * goal <= 100 * x[0] <= 90 * goal]
            expected |= {(anchor, positive, rank, i, goal, score) for rank, (score, i) in enumerate(band[:4], 1)}
    assert expected and len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_table_scores_are_exact():
    random = np.random.default_rng(1)
    for size, largest in ((3, 5), (8, 300), (20, 1 << 22)):
        a, v = (random.integers(-largest, largest + 1, (n, size)) for n in (5, 40))
        table, planes = hard_negatives.subset_sums(a), hard_negatives.bit_planes(v)
        assert (hard_negatives.scores(table, planes) == v @ a.T).all()


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert sorted_lists.search(empty, empty).count() == hard_negatives.mine(empty, empty).count() == 0
    alone = spark.createDataFrame([(0, [1.0, 2.0], 1, "x", 1)], SCHEMA)
    assert sorted_lists.search(alone, alone).count() == hard_negatives.mine(alone, alone).count() == 0
    assert sorted_lists.search(alone, alone).select(F.col("score")).schema[0].dataType.typeName() == "long"
