"""The corpus operators and the pipeline on very long, oddly made and repeating texts, all made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlens.llm import chat_format, language_id, license_scan, line_dedup, passage_dedup, quality_rules, vector_search
from postlens.llm.expressions import UPPER

TEXTS = "doc_id long, text string"
PROSE = "the old man and the sea of which he had often told them when it was late and the boats were still out there with "


def test_chats_of_any_length_keep_their_turns(spark):
    record = F.to_json(F.struct(F.repeat(F.lit('a"\n'), 7_200_000).alias("prompt"), F.lit("ok").alias("response")))
    found = chat_format.format_chats(spark.range(1).select(record.alias("record")))
    turns = chat_format.read_turns(F.col("formatted"))
    assert found.select(F.length(F.get(turns, F.lit(0))["text"]), F.get(turns, F.lit(1))["text"]).first()[:] == (21_600_000, "ok")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabularies")
def test_long_runs_of_blanks_are_packed(spark):
    from postlens.llm import token_packing

    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, "short")], TEXTS)
    found = token_packing.pack(docs).groupBy("doc_id").agg(F.sum("length"), F.max("doc_tokens")).collect()
    assert {r.doc_id: r[1] for r in found} == {r.doc_id: r[2] for r in found} and {r.doc_id for r in found} == {1, 2}


def test_letters_decide_whether_a_text_has_a_language():
    assert not any(map(language_id.has_letter, ["", "½ ²", "12 !_", "Ⅷ"])) and all(map(language_id.has_letter, ["½a", "я", "ª"]))


def test_a_cut_takes_whole_characters_and_leaves_replacement_characters(spark):
    # The shared passage begins and ends inside two-byte characters that differ in their other byte.
    passage = "ñ" + "shared passage of many bytes in both of the texts here" + "é"
    docs = spark.createDataFrame([(1, f"one � {passage}"), (2, f"two � {'ð'}{passage[1:-1]}{'è'} end �")], TEXTS)
    found = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(docs, whole_characters=True).collect()}
    assert found[1].n_removed == 0 and bytes(found[2].kept).decode() == "two � ð end �"
    cut = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert cut == {1: f"one � {passage}", 2: "two � ð end �"}


def test_english_in_capitals_passes(spark):
    words = random.Random(2).sample(PROSE.upper().split() * 4, 90)
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(f"X{i}LOGIN" for i in range(90)))], TEXTS)
    assert {r.doc_id: r.kept for r in quality_rules.measure(docs).collect()} == {1: True, 2: False}


def test_very_long_vectors_are_found(spark):
    made = np.random.default_rng(4).normal(size=(60, 8))
    made[3] *= 1e22
    made[4] = made[3] * 2
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.search(table, table.filter("vec_id = 3"), 1).collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(3, 4)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lines_match_brute_force(spark, ansi):
    pick = random.Random(8)
    lines = ["Shared LINE number one", "shared line number one ", "\tÉté à la plage", "été à la plage", "short", "", "another line here", "K elvin degrees"]
    texts = {i: "\n".join(pick.choices(lines, k=pick.randint(1, 6)) + [f"own line of {i}" * (i % 2)]) for i in range(40)}
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(str.maketrans(UPPER, UPPER.lower()))
    holders = {}
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    expected = {}
    for doc, text in texts.items():
        kept = [x for x in text.split("\n") if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        expected[doc] = (text.count("\n") + 1, text.count("\n") + 1 - len(kept), "\n".join(kept))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        found = line_dedup.deduplicate_lines(spark.createDataFrame(list(texts.items()), TEXTS)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert {r.row.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in found} == expected


def test_notices_outside_the_training_wordings(spark):
    notices = {
        "lgpl": "This library is distributed under the GNU Lesser General Public License, version 2.1.",
        "agpl": "Released under the terms of the GNU Affero General Public License v3.",
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed",
        "eupl": "Licensed under the EUPL, Version 1.2 or later",
        "isc": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that",
        "cc0": "To the extent possible under law, the author(s) have dedicated all copyright and related\nand neighboring rights to this work to the public domain under CC0 1.0.",
        "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.",
        "none": "Er kommt mit dem Auto; the album was released under a new label, a license was not needed.",
    }
    table = spark.createDataFrame(list(notices.items()), "doc_id string, text string")
    found = license_scan.find_licenses(table, *license_scan.train(spark)).filter("family <> 'unknown'").collect()
    assert sorted((r.doc_id, r.family) for r in found) == sorted((name, name) for name in notices if name != "none")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabularies")
def test_the_pipeline_keeps_one_copy_and_packs_the_rest(spark, tmp_path):
    pick = random.Random(6)
    prose = [" ".join(pick.choices(PROSE.split() + [f"w{pick.random():.6f}" for _ in range(60)], k=120)) for _ in range(12)]
    boiler = "\nAll readers should know that this line is on every page"
    rows = [(i, text + boiler, "en", "s", 0) for i, text in enumerate(prose)]
    rows += [(50, prose[3] + " more" + boiler, "en", "s", 0), (51, "too short", "en", "s", 0), (52, None, None, None, None)]
    docs = spark.createDataFrame(rows, TEXTS + ", lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == set(range(12))
    assert kept[0].text.endswith(boiler) and kept[5].text == prose[5] and kept[5].n_chars == len(prose[5])
    packed = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in packed} == set(kept) and all(r.n == r["all"] for r in packed)
