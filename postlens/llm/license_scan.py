"""Licence scan: finds paragraphs that place a text under a known licence.

A logistic regression over hashed words and word pairs, trained on wordings of
each licence family and on sentences that only sound like them, gives a
family's probability. The threshold below which a paragraph stays unknown is
calibrated on sentences kept out of training, and a prediction counts only if
the paragraph also shares enough words with one of the family's templates.
Notices are often wrapped, so runs of neighbouring lines are scored too, and
the run that fits best counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.expressions import read_table

UNKNOWN = "unknown"
# Usual wordings of notices and the telling paragraphs of licence texts, by licence family.
TEMPLATES = {
    "agpl": [
        "licensed under the agpl version 3",
        "released under the gnu affero general public license",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    ],
    "apache-2.0": [
        "licensed under the apache license version 2.0",
        "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license",
        "this project is released under the apache 2.0 license",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "use of this source code is governed by a bsd style license",
        "distributed under the bsd 3 clause license",
    ],
    "cc-by": [
        "licensed under cc by 4.0",
        "licensed under cc by sa 4.0",
        "text available under cc by sa 4.0",
        "this work is licensed under a creative commons attribution 4.0 international license",
        "text is available under the creative commons attribution sharealike license",
    ],
    "cc-by-nc": [
        "licensed under cc by nc 4.0",
        "licensed under cc by nc sa 4.0",
        "this work is licensed under a creative commons attribution noncommercial 4.0 international license",
    ],
    "cc0": [
        "released under cc0 1.0",
        "this work is dedicated to the public domain under cc0 1.0 universal",
        "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    ],
    "eupl": [
        "licensed under the eupl version 1.2",
        "licensed under the european union public licence",
    ],
    "gpl": [
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and modify it under the terms of the gnu general public license",
        "released under the gpl version 2 or later",
        "distributed under gpl version 3",
        "licensed under the gpl version 3",
    ],
    "isc": [
        "licensed under the isc license",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "lgpl": [
        "licensed under the lgpl version 3",
        "released under the gnu lesser general public license",
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    ],
    "mit": [
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
    ],
    "mpl-2.0": [
        "licensed under the mpl 2.0",
        "released under the mozilla public license",
        "this source code form is subject to the terms of the mozilla public license version 2.0",
    ],
    UNKNOWN: [
        "you need a valid driving license to rent a car",
        "the driving licence was released by the office under the new rules",
        "the restaurant was licensed to sell wine in may",
        "copyright law protects the work of authors in general",
        "all rights reserved no part of this book may be copied",
        "she works under a general manager of the public library",
        "the software is sold with a commercial license for each user",
        "the license agreement between the two companies ended",
        "the warranty covers free repair of the device",
        "a fishing license is required at this lake",
        "you may not copy modify or distribute this software without written permission of the company",
        "the foundation published free books for the general public",
        "er kommt mit dem auto und mit seiner lizenz",
        "the album was released under a new label in the european union",
        "the source of the river is in the mountains of the north",
        "permission to build the house was granted by the city for a fee",
        "the apache lived in the south west of the country",
        "people of the creative industries met in a common hall",
        "the university of california at berkeley is a public university",
        "the first version of the program was written by two students",
    ],
}
# A line with one of these words is reported even if no family is confirmed.
NOTICE_WORDS = r"(?i)licen[cs]|redistribut|copyright|creative commons|\bgpl|hereby granted"
# A notice shares these parts of a template's words and of its pairs of neighbouring words.
MIN_SHARED_WORDS, MIN_SHARED_PAIRS = 0.6, 0.4
# Runs of lines to score from each line on. A run grows only while its first half is shorter than NOTICE_CHARS,
# which is about twice the longest template.
RUN_LINES = [1, 2, 4, 8, 16, 32, 64]
NOTICE_CHARS = 300
# A line without letters and digits ends a paragraph, as an empty comment line does.
BLANK_LINE = r"(?:^|\n)[^\p{L}\p{N}\n]*(?=\n|\z)"


def _bare(column: str) -> Column:
    """Words of a paragraph with single blanks between them; a version number stays whole, and ``v3`` is ``version 3``."""
    text = F.regexp_replace(F.lower(column), r"v(?=\d)(?<=\bv|gplv)", " version ")
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}.]+|\.(?!\d)", " "))


def _set(terms: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in sorted(set(terms))])


def _word_set(text: str) -> Column:
    return _set(text.split())


def _pair_set(text: str) -> Column:
    words = text.split()
    return _set([f"{a} {b}" for a, b in zip(words, words[1:], strict=False)])


def _overlap(template: str) -> Column:
    """The part of a template's words that a paragraph shares; 0 if they stand apart from each other there."""
    part = F.size(F.array_intersect("words", _word_set(template))) / len(set(template.split()))
    pairs = _pair_set(template)
    together = F.size(F.array_intersect("pairs", pairs)) >= MIN_SHARED_PAIRS * F.size(pairs)
    return F.when(together, part).otherwise(0.0)


def _may_hold_notice(text: str, bare: Column) -> Column:
    """False only where no part of a text shares enough words with a known family and no word hints at a notice."""
    known = [text for name, texts in TEMPLATES.items() if name != UNKNOWN for text in texts]
    # Compared once with all templates' words together, so that each template meets a few words only.
    shared = F.array_intersect(F.split(bare, " "), _word_set(" ".join(known)))
    close = F.exists(
        F.array(shared),
        lambda words: reduce(
            Column.__or__, [F.size(F.array_intersect(words, _word_set(t))) / len(set(t.split())) >= MIN_SHARED_WORDS for t in known]
        ),
    )
    return F.col(text).rlike(NOTICE_WORDS) | close


def examples(spark: SparkSession) -> DataFrame:
    """Training rows: every template whole, without its first or last words, and between other words."""
    templates = [(float(label), name, text) for label, (name, texts) in enumerate(TEMPLATES.items()) for text in texts]
    # One local table: a union of a table per template makes plans that fill the driver's memory.
    rows = spark.createDataFrame(templates, "label double, family string, template string").coalesce(1).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(7).cast("long"))).alias("form"), "label", "family", "template"
    )
    w = F.split("template", " ")
    cut = (F.col("form") % 4).cast("int")
    length = F.greatest(F.size(w) - cut, F.lit(3))
    text = F.array_join(F.when(F.col("form") < 4, F.slice(w, 1, length)).otherwise(F.slice(w, F.size(w) - length + 1, length)), " ")
    return rows.withColumn("text", text)


def train(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The classifier, and the probability that a paragraph must exceed to count as a known family.

    The threshold is the highest probability that a sentence of no family
    reaches when a second model has not seen that form of it, but at least 0.5.
    """
    stages = [
        Tokenizer(inputCol="text", outputCol="words"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(regParam=0.003, maxIter=40),
    ]
    rows = examples(spark).cache()
    partial = Pipeline(stages=stages).fit(rows.filter("form % 2 = 0"))
    known = F.array_max(F.slice(vector_to_array("probability"), 1, len(TEMPLATES) - 1))
    unseen = partial.transform(rows.filter((F.col("form") % 2 == 1) & (F.col("family") == UNKNOWN)))
    highest = unseen.agg(F.max(known)).first()[0]
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    return model, min(max(0.5, highest), 0.9)


def _runs(lines: Column) -> Column:
    """Runs of neighbouring lines inside a paragraph, each with its first ``line`` (from 0) and its text, ``notice``."""

    def run(first: Column, i: Column, size: int) -> Column:
        if size == 1:
            return F.when(~first.rlike(BLANK_LINE), F.struct(i.alias("line"), first.alias("notice")))
        half = F.array_join(F.slice(lines, i + 1, F.lit(size // 2)), "\n")
        text = F.array_join(F.slice(lines, i + 1, F.lit(size)), "\n")
        grows = (i + size // 2 < F.size(lines)) & (F.length(half) < NOTICE_CHARS) & ~half.rlike(BLANK_LINE)
        return F.when(grows, F.struct(i.alias("line"), F.get(F.split(text, BLANK_LINE, 2), F.lit(0)).alias("notice")))

    runs = F.transform(lines, lambda first, i: F.array(*[run(first, i, size) for size in RUN_LINES]))
    return F.filter(F.flatten(runs), lambda x: x.isNotNull())


def _apart(found: Column) -> Column:
    """The entries of ``found`` that share no line with an earlier one that is kept."""
    return F.aggregate(
        found,
        F.slice(found, 1, 0),
        lambda kept, x: F.when(
            F.exists(kept, lambda k: (x["line"] < k["line"] + k["size"]) & (k["line"] < x["line"] + x["size"])), kept
        ).otherwise(F.concat(kept, F.array(x))),
    )


def find_licenses(docs: DataFrame, model: PipelineModel, threshold: float) -> DataFrame:
    """One row per licence notice, and per other line that looks like one.

    Returns ``doc_id``, ``line`` (the first, from 0), ``family``,
    ``probability``, ``shared_words`` (of the closest template) and ``notice``,
    the text of one or more lines. ``family`` is ``unknown`` where the
    classifier or the templates do not confirm a known one. Null and empty
    texts have no notices; repeated rows are reported as often as they occur.
    """
    likely = docs.filter(_may_hold_notice("text", _bare("text"))).withColumn("row", F.monotonically_increasing_id())
    runs = likely.select("row", "doc_id", F.split("text", "\n").alias("lines")).select("row", "doc_id", F.inline(_runs(F.col("lines"))))
    found = runs.withColumn("text", _bare("notice")).filter(_may_hold_notice("notice", F.col("text")))
    names = F.array(*[F.lit(x) for x in TEMPLATES])
    scored = model.transform(found).select(
        "row", "doc_id", "line", "notice", F.size(F.split("notice", "\n")).alias("size"), F.array_distinct("words").alias("words"), F.array_distinct("pairs").alias("pairs"),
        F.get(names, F.col("prediction").cast("int")).alias("best"), F.array_max(vector_to_array("probability")).alias("probability"),
    )
    shared = F.lit(0.0)
    for name, texts in TEMPLATES.items():
        overlaps = [_overlap(text) for text in texts]
        shared = F.when(F.col("best") == name, F.greatest(*overlaps)).otherwise(shared)
    confirmed = (F.col("best") != UNKNOWN) & (F.col("probability") > threshold) & (F.col("shared_words") >= MIN_SHARED_WORDS)
    judged = scored.withColumn("shared_words", shared).withColumn("family", F.when(confirmed, F.col("best")).otherwise(UNKNOWN))
    # Known families first, then the closest fit; of equal fits the shortest, so sure ones count alike.
    fit = F.least("probability", F.lit(0.9)) * F.col("shared_words")
    order = [(F.col("family") == UNKNOWN).alias("unknown"), (-fit).alias("misfit"), "size", "line"]
    entry = F.struct(F.struct(*order).alias("order"), "doc_id", "line", "size", "family", "probability", "shared_words", "notice")
    notices = judged.filter((F.col("family") != UNKNOWN) | ((F.col("size") == 1) & F.col("notice").rlike(NOTICE_WORDS))).groupBy("row").agg(
        F.sort_array(F.collect_list(entry)).alias("found")
    )
    return notices.select(F.inline(_apart(F.col("found")))).select(
        "doc_id", "line", "family", "probability", "shared_words", "notice"
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_table(spark, folder, "documents"), *train(spark))
