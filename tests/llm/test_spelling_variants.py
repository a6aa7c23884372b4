"""Spelling variants against brute force, on words made here."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from postlens.llm import spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    shorter = {a[:i] + a[i + 1 :] for i in range(len(a))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return b in shorter


def expected_groups(words: list[str], min_chars: int, min_count: int) -> dict:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= min_chars and n >= min_count}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= 5 * counts[w]}
    out = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, counts[word], len(near[word]), counts[form[word]] if word in form else None)
    return out


@pytest.mark.parametrize("min_chars", [2, 6])
def test_groups_match_brute_force(spark, min_chars):
    # Made-up words over few letters, so that many are near each other, also with repeated letters and accents.
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(400)]
    words = [w for w in vocabulary for _ in range(pick.choice([1, 5, 6, 30, 160]))] + ["aaaaaaa"] * 5000
    table = spark.createDataFrame([(w,) for w in words] + [(None,), ("",)], "word string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants.group_variants(table, min_chars=min_chars).collect()}
    expected = expected_groups(words, min_chars, 5)
    assert found == expected
    assert any(root not in (word, form) for word, (form, root, *_) in expected.items())


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Été d'Ärger, x-RAY42b\n\n"), (2, None), (3, ""), (4, "1 2 日本")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.document_words(docs).collect()] == ["Été", "d", "Ärger", "x", "ray", "b"]


def test_no_words_give_no_rows(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string")).count() == 0
