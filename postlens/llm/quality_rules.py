"""Quality rules: a table of thresholds compiled into Spark expressions.

Each rule bounds one measured ratio of a text. Measures and verdict are plain
column expressions over whole texts, so the filter runs inside the scan's own
tasks without a shuffle, and a document's verdict never depends on others.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.expressions import SPACE_CLASS, read_table, words

# Frequent function words of English, German, French and Spanish, and of other languages written with their letters:
# Italian, Portuguese, Dutch, Swedish, Danish and Norwegian, Finnish, Hungarian, Indonesian and Malay, Swahili, Tagalog.
STOP_WORDS = [
    "a", "and", "are", "as", "be", "by", "for", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "das", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "dans", "des", "en", "est", "et", "la", "le", "les", "que", "un", "une",
    "con", "de", "del", "el", "las", "los", "para", "por", "se", "una", "y",
    "che", "di", "il", "per", "sono", "com", "do", "não", "os", "uma", "een", "het", "niet", "van", "zijn",
    "att", "det", "och", "som", "av", "er", "og", "til", "ei", "ja", "oli", "että", "az", "egy", "hogy", "nem",
    "dan", "dengan", "ini", "untuk", "yang", "katika", "kwa", "na", "ya", "ang", "mga", "ng", "sa",
]
# Letters of these languages; a text in which more than one letter in a hundred is another one is in none of them.
COVERED_LETTERS = "a-zA-ZäöüßÄÖÜàâæçéèêëîïôœùûÿÀÂÆÇÉÈÊËÎÏÔŒÙÛŸáíñóúÁÍÑÓÚãõìòÃÕÌÒåøÅØőűŐŰ"
MAX_OTHER_PERCENT = 1


class Rule(NamedTuple):
    """A document passes while ``low <= measure <= high``."""

    measure: str
    low: float
    high: float


# Applied to documents that pass the base rules; ``stop_words`` counts the different ones in a text, and is null
# where a text has fewer than two and is in a language without a list. A rule does not apply to a null measure.
RULES = [
    Rule("symbols_per_word", 0.0, 0.3),
    Rule("shouts_per_word", 0.0, 0.3),
    Rule("mean_word_chars", 2.0, 20.0),
    Rule("stop_words", 2, len(STOP_WORDS)),
    Rule("duplicate_line_ratio", 0.0, 0.5),
]
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _count_matches(text: Column, character_class: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, character_class + "+", ""))).cast("long")


def _stop_words(w: Column, text: Column) -> Column:
    """How many different stop words a text has; null if it lacks them because its language has no list."""

    def count(n: Column) -> Column:
        letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
        others = F.length(F.regexp_replace(text, rf"[\P{{L}}{COVERED_LETTERS}]+", ""))
        return F.when((n >= 2) | (100 * others <= MAX_OTHER_PERCENT * letters), n)

    known = F.array(*map(F.lit, STOP_WORDS))
    # Few texts need the second look, at words in lower case.
    as_written = F.size(F.array_intersect(w, known))
    found = _bind(as_written, lambda n: F.when(n >= 2, n).otherwise(F.size(F.array_intersect(F.transform(w, F.lower), known))))
    return _bind(found, count)


def _bind(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to an expression that reads it many times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _window_keys(w: Column, bits: Column) -> Column:
    """One number per three-word window, ascending: its hash above the lowest ``bits`` bits, its position in them."""
    keys = F.transform(w, lambda x, i: _left(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), bits) + i)
    return F.sort_array(F.slice(keys, 1, F.greatest(F.size(w) - 2, F.lit(0))))


def _repeated_starts(w: Column, keys: Column, bits: Column) -> Column:
    """Where windows start that occur twice or more; equal ones are neighbours in ``keys``, and their words decide."""

    def at(key: Column, word: int = 0) -> Column:
        return (key - _left(_right(key, bits), bits)).cast("int") + word

    neighbours = F.filter(
        F.transform(
            keys,
            lambda x, j: F.when(
                _right(x, bits) == _right(F.get(keys, j + 1), bits), F.array(at(x), at(F.get(keys, j + 1)))
            ),
        ),
        lambda pair: pair.isNotNull(),
    )
    same = F.filter(
        neighbours,
        lambda p: (F.get(w, F.get(p, F.lit(0))) == F.get(w, F.get(p, F.lit(1))))
        & (F.get(w, F.get(p, F.lit(0)) + 1) == F.get(w, F.get(p, F.lit(1)) + 1))
        & (F.get(w, F.get(p, F.lit(0)) + 2) == F.get(w, F.get(p, F.lit(1)) + 2)),
    )
    return F.sort_array(F.array_distinct(F.flatten(same)))


def _covered_words(starts: Column) -> Column:
    """Words inside the three-word windows at ``starts``, each once."""
    return F.aggregate(
        F.transform(starts, lambda i, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - i, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )


def measure(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Every document with its counts, ``base_failed`` and the verdict ``kept``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, the measures of the rules and both
    flags, beside ``row``, a struct of the input row. A null or empty text has
    no words and fails. Repeated rows are judged one by one.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    split = docs.select(F.struct("*").alias("row")).select(
        "row",
        words(F.col("row.text")).alias("w"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        _count_matches(text, r"[#*$%&|<>]").alias("n_symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).alias("shouts"),
    )
    # Enough bits for any position in this text; the rest of each key holds the window's hash.
    keyed = split.withColumn("bits", F.length(F.bin(F.size("w").cast("long")))).withColumn(
        "keys", _window_keys(F.col("w"), F.col("bits"))
    )
    counted = keyed.withColumn("starts", _repeated_starts(F.col("w"), F.col("keys"), F.col("bits"))).select(
        "row",
        "n_symbols",
        "shouts",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        _covered_words(F.col("starts")).alias("n_repeat_words"),
        _stop_words(F.col("w"), F.coalesce(F.col("row.text"), F.lit(""))).alias("stop_words"),
    )
    measured = counted.select(
        F.col("row"),
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        _ratio(F.col("n_symbols"), F.col("n_words")).alias("symbols_per_word"),
        _ratio(F.col("shouts"), F.col("n_words")).alias("shouts_per_word"),
        _ratio(F.col("word_chars"), F.col("n_words")).alias("mean_word_chars"),
        "stop_words",
        _ratio(F.col("n_dup_lines"), F.col("n_lines")).alias("duplicate_line_ratio"),
        (
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
        ).alias("base_failed"),
    )
    verdict = ~F.col("base_failed")
    for rule in rules:
        verdict = verdict & F.coalesce(F.col(rule.measure).between(rule.low, rule.high), F.lit(True))
    return measured.withColumn("kept", verdict)


def keep_good(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    # A generator instead of a filter: the optimiser would copy all measures into a filter's condition.
    return measure(docs, rules).select(F.inline(F.when(F.col("kept"), F.array("row"))))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return measure(read_table(spark, folder, "documents")).drop("row")
