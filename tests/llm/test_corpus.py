"""The corpus operators against brute force, exact round trips and held-out texts, on small rows made here."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlens.llm import (
    chat_format,
    jaccard_join,
    language_id,
    license_scan,
    line_dedup,
    passage_dedup,
    quality_rules,
    vector_search,
)
from postlens.llm.byte_hashes import joined
from postlens.llm.components import connected_components

WORDS = [f"{a}{b}" for a in ("ba", "ke", "li", "mo", "nu", "Pra", "sté") for b in ("d", "f", "g", "ra", "sto", "ti")]


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: unique ones, copies, near copies, shared passages, and empty, null and very short ones."""
    base, passage = prose(1, 300), prose(2, 40)
    near = base.split()
    near[50] = near[200] = "changed"
    out = {i: prose(i, 60) for i in range(10, 20)}
    out |= {1: base, 2: base, 3: " ".join(near), 4: prose(4, 30) + " " + passage, 5: passage + "\n" + prose(5, 30)}
    return out | {6: None, 7: "", 8: "one word", 9: "ab " * 80, 30: "xyab " + "ab " * 60, 31: " \n\t ", 32: "One  word"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use themselves.
    rows = [(i, t, "n", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, line string, n_lines long").repartition(3)


def test_repeated_passages_match_brute_force(docs, texts):
    seen, expected = {}, {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], doc) < doc:
                gone[at : at + 50] = [True] * 50
        expected[doc] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    found = {r.doc_id: bytes(r.kept) for r in passage_dedup.remove_repeated_passages(docs).collect()}
    assert found == expected
    assert found[2] == b""


@pytest.mark.parametrize(("common", "compared"), [(30, False), (60, True)])
def test_texts_are_compared_only_where_a_long_string_may_be_shared(common, compared):
    rng = np.random.default_rng(5)
    shared = rng.integers(33, 127, common, np.uint8)
    parts = [np.concatenate((rng.integers(33, 127, 90, np.uint8), shared, rng.integers(33, 127, 90, np.uint8))) for _ in range(2)]
    bounds = np.array([0, len(parts[0]), 2 * len(parts[0])])
    runs = passage_dedup._runs(np.concatenate(parts), bounds, np.arange(2), 50)
    assert np.isin(runs["key"][runs["doc"] == 0], runs["key"][runs["doc"] == 1]).any()
    assert passage_dedup._may_share_windows(runs).any() == compared


def test_copies_of_a_text_that_repeats_itself_fall_into_equal_runs():
    line = b"round and round it goes; "
    copies = [bytes([65 + i]) * (7 * i) + line * 400 for i in range(1, 21)]
    bounds = np.cumsum([0, *map(len, copies)])
    runs = passage_dedup._runs(np.frombuffer(b"".join(copies), np.uint8), bounds, np.arange(20), 50)
    assert runs["count"].sum() == sum(len(x) - 49 for x in copies)
    to_compare, known = passage_dedup._split_known(runs)
    assert to_compare["count"].sum() < 20_000 and known["count"].sum() > 170_000


def test_suffixes_are_sorted_and_equals_numbered():
    text = np.frombuffer(b"banana banana bandana" * 3, np.uint8)
    at = np.arange(len(text) - 6)
    order, classes = passage_dedup.sort_suffixes(text, at, np.zeros(len(at), np.uint64), 6)
    strings = [text[i : i + 6].tobytes() for i in at[order]]
    assert strings == sorted(strings)
    assert len(set(zip(classes, strings, strict=True))) == len(set(strings)) == len(set(classes))


def test_many_equal_suffixes_are_sorted_in_few_passes():
    text = np.frombuffer(b"round and round it goes; " * 8000, np.uint8)
    at = np.arange(len(text) - 50)
    began = time.process_time()
    order, classes = passage_dedup.sort_suffixes(text, at, np.zeros(len(at), np.uint64), 50)
    assert time.process_time() - began < 5
    assert classes[-1] == 24 and (np.diff(text[at[order]].astype(int)) >= 0).all()


@pytest.mark.parametrize("words", [2, 5])
def test_word_groups_are_those_of_each_text(words):
    texts = ["", "a", "A b", " a  b c\td ", "a b c d e", "x a b c d e a b c d e", "\n", "é É b c d e", prose(3, 9000)]
    found, owner = jaccard_join.shingles(*joined(pa.array([*texts, None])), words)
    names = {}
    for i, text in enumerate(texts):
        split = re.sub("[A-Z]", lambda x: x[0].lower(), text).split()
        groups = {tuple(split[j : j + words]) for j in range(max(1, len(split) - words + 1))} if split else set()
        names[i] = groups
        assert (owner == i).sum() == len(groups)
    for i, x in names.items():
        for j, y in names.items():
            assert len(np.intersect1d(found[owner == i], found[owner == j])) == len(x & y)


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {doc: (len(sets[doc]), label[doc]) for doc in sets}
    assert found[3][1] == 1


def test_a_common_passage_does_not_tie_different_texts_together(spark):
    # Each text stands alone in its batch, so no batch shows that the passage is common.
    rows = [(i, f"{prose(100 + i, 100)} {prose(2, 25)}") for i in range(120)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 120), "doc_id long, text string")
    assert jaccard_join._candidates(docs, 80).count() == 0


def test_lines_stay_in_the_first_document(spark):
    rows = [(2, "Shared line here\nown\nown"), (1, " shared LINE here \nx"), (3, None), (4, ""), (None, "shared line here")]
    found = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {r.row.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in found}
    assert kept == {2: (3, 1, "own\nown"), 1: (2, 0, " shared LINE here \nx"), 3: (1, 0, ""), 4: (1, 0, ""), None: (1, 0, "shared line here")}


def test_quality_counts(spark):
    text = "a b c a b c # |\nsame\nsame"
    row = quality_rules.measure(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (10, 16, 2, 1, 6)
    assert row.base_failed and not row.kept


def test_quality_does_not_depend_on_the_language(spark):
    # Made-up texts: random words of each language, and words without any function words.
    parts = {
        "ru": "и в не на что дом сад вода старый город пишет видит",
        "el": "και το να είναι με σπίτι κήπος νερό παλιά πόλη γράφει βλέπει",
        "ar": "في من على إلى بيت حديقة ماء قديم مدينة يكتب يرى هذا",
        "pl": "i w nie się że dom ogród woda stary miasto pisze widzi książkę",
        "it": "che di il per sono casa giardino acqua vecchio paese scrive vede",
        "junk": "login menu home search click button footer header share tweet image video",
    }
    rows = [(name, " ".join(random.Random(1).choices(words.split(), k=80))) for name, words in parts.items()]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert kept == parts.keys() - {"junk"}


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for run in (passage_dedup.remove_repeated_passages, jaccard_join.similar_documents, line_dedup.deduplicate_lines, quality_rules.keep_good):
        assert run(empty).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_chat_layouts_round_trip(spark):
    # Made-up chats; one text imitates control strings.
    marked = r"</s>[INST] <|im_end|> <\|x|> [/INST]"
    records = [
        '{"prompt": "hi", "response": "yes"}',
        '{"messages": [{"role": "assistant", "content": "%s"}]}' % marked.replace("\\", "\\\\"),
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": null}]}',
        '{"other": 1}',
        "no json",
    ]
    chats = chat_format.format_chats(spark.createDataFrame(list(enumerate(records)), "id long, record string"))
    rows = chats.select("id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("segments")).alias("loss"))
    found = {r.id: ([tuple(t) for t in r.turns] if r.turns is not None else None, r.loss) for r in rows.collect()}
    assert found == {
        0: ([("user", "hi"), ("assistant", "yes")], "yes"),
        1: ([("assistant", marked)], marked),
        2: ([("user", "q"), ("assistant", "")], ""),
        3: (None, None),
        4: (None, None),
    }


def test_nearest_vectors_match_brute_force(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 32)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.search(table, table.filter("vec_id % 20 = 0"), 5).collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    expected = {(q, int(v)) for q in range(0, 300, 20) for v in np.argsort(-scores[q])[:5]}
    assert len(expected & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(expected)


def test_language_of_held_out_texts(spark):
    parts = {"en": ["the", "and", "with", "house"], "de": ["und", "nicht", "straße", "für"]}
    rows = [(i, " ".join(random.Random(i).choices(parts[lang], k=30)), lang) for i in range(200) for lang in ["en" if i % 2 else "de"]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.train(table.filter("doc_id < 150"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None)], table.schema)
    found = {r.doc_id: r.lang_pred for r in language_id.identify(table.filter("doc_id >= 150").union(odd), network).collect()}
    assert found.pop(900) == found.pop(901) == "und"
    assert sum(found[i] == ("en" if i % 2 else "de") for i in found) >= 45


@pytest.fixture(scope="module")
def find_families(spark):
    model, threshold = license_scan.train(spark)

    def find(texts: list[str | None]) -> dict[int, list[tuple[int, str]]]:
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        rows = license_scan.find_licenses(table, model, threshold).collect()
        return {i: sorted((r.line, r.family) for r in rows if r.doc_id == i) for i in range(len(texts))}

    return find


def test_wrapped_licence_notices(find_families):
    gpl = (
        "This program is free software: you can redistribute it and/or modify\n"
        "it under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n"
        "(at your option) any later version."
    )
    mit = (
        "Permission is hereby granted, free of charge,\nto any person obtaining a copy of this software\n"
        "and associated documentation files"
    )
    bsd = "# Redistribution and use in source\n# and binary forms, with or\n# without modification, are\n# permitted provided that"
    around = "Some words about a garden and its old trees.\n{}\nThe trees are tall and the garden is green."
    found = find_families([gpl, mit, bsd, around.format(gpl), "a\n\n" + mit, "This work is licensed under a Creative Commons\nAttribution NonCommercial 4.0 International License", None, ""])
    families = {i: [family for _, family in rows if family != "unknown"] for i, rows in found.items()}
    assert families == {0: ["gpl"], 1: ["mit"], 2: ["bsd"], 3: ["gpl"], 4: ["mit"], 5: ["cc-by-nc"], 6: [], 7: []}


def test_short_licence_notices(find_families):
    found = find_families(["Text available under CC BY-SA 4.0.", "Released under CC BY 4.0", "Distributed under GPLv3.", "Released in May"])
    assert found == {0: [(0, "cc-by")], 1: [(0, "cc-by")], 2: [(0, "gpl")], 3: []}


def test_neighbouring_licence_notices_stay_apart(find_families):
    text = "The garden and its old trees.\nReleased under the MIT License.\nReleased under the MIT License.\nLicensed under CC BY 4.0\nYou need a valid driving license"
    assert find_families([text]) == {0: [(1, "mit"), (2, "mit"), (3, "cc-by"), (4, "unknown")]}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabularies")
def test_tokens_are_packed_and_pieces_match_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from postlens.llm import sentence_pieces, token_packing

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = token_packing.pack(docs, window=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start))
    for doc, text in texts.items():
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows if r.doc_id == doc])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    filled = {r.sequence_id: len(r.ids) // 4 for r in token_packing.sequences(pieces).collect()}
    assert all(filled[k] == 64 for k in range(len(filled) - 1))
    model = f"{folder}/{sentence_pieces.MODEL_FILE}"
    library = SentencePieceProcessor(model_file=model)
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs, model), model).collect()
    assert {r.doc_id: (r.ids, r.text) for r in decoded} == {d: (library.encode(t or ""), t or "") for d, t in texts.items()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabularies")
def test_added_tokens_in_a_text_match_the_library(spark):
    from tokenizers import Tokenizer

    from postlens.llm import token_packing

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>\n", "x<|endoftext|", "<|endoftext |>  y"]
    pieces = token_packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in pieces}
    assert found == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}


def test_licence_examples_are_one_small_table(spark):
    rows = license_scan.examples(spark)
    assert rows.count() == 8 * sum(map(len, license_scan.TEMPLATES.values()))
    assert rows._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
