"""Spelling variants: words that differ by one character, grouped under the most frequent form.

Near words are found by asymmetric chunks. Of two words one edit apart, the
longer one (of equally long ones, either) is cut into two disjoint halves. An
edit changes only one of them, so the other is also in the shorter word, moved by
at most one position. One word thus contributes two chunks, the other all its
substrings of that length with their positions, and a join of the two finds the
candidates, which are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.expressions import lower_ascii
from postlens.session import materialise

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS, MIN_COUNT = 6, 5
# A form is this many times as frequent as its variant, at least.
TIMES = 5


def letter_runs(text: Column) -> Column:
    """The words of a text: runs of letters with A to Z lower-cased; none for a null text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0)), lower_ascii)


def frequent_words(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for the words in column ``word`` that are long and frequent enough."""
    counts = words.filter(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= min_count)


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct words that differ by one inserted, deleted or replaced character; each pair once.

    Words are at least two characters long.
    """
    length, half = F.length("word"), F.floor(F.length("word") / 2).cast("int")

    def chunk(start: Column, size: Column) -> Column:
        return F.substr("word", start + 1, size)

    # A chunk may have moved by one place. Both halves of an odd word leave out its middle character.
    starts = F.explode(F.array(F.lit(0), length - half))
    cut = words.select("word", length.alias("size"), half.alias("half"), starts.alias("start"))
    chunks = cut.select(
        F.col("word").alias("a"), "size", chunk(F.col("start"), F.col("half")).alias("gram"),
        F.explode(F.array(F.col("start"), F.col("start") - 1)).alias("at"),
    )
    # The other word is as long as the cut one or one character shorter.
    other = words.select("word", F.explode(F.array(length, length + 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    grams = other.select("word", "size", half.alias("half"), F.explode(F.sequence(F.lit(0), length - half)).alias("at")).select(
        F.col("word").alias("b"), "size", chunk(F.col("at"), F.col("half")).alias("gram"), "at"
    )
    same = (chunks["size"] == grams["size"]) & (chunks["gram"] == grams["gram"]) & (chunks["at"] == grams["at"])
    once = (F.length("b") < F.length("a")) | (F.col("a") < F.col("b"))
    return chunks.join(grams, same & once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at ``word``.

    Each round doubles the steps that a word has taken, so long chains take few rounds.
    """
    roots = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialise(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """Spelling variants among the occurrences in column ``word``; one row per frequent word.

    Returns ``word``; ``form``, its most frequent near word if that is ``times``
    as frequent or more (ties go to the smallest word), else null; ``root``,
    where the chain of forms ends, the word itself if it has none; ``n``, the
    word's occurrences; ``n_near``, its near words; and ``form_n``, the form's
    occurrences. Null words and words that are too short or rare take no part.
    """
    counts = materialise(frequent_words(words, min_chars, min_count))
    pairs = near_pairs(counts.select("word"))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    sized = both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = sized.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")).alias("best")
    )
    is_form = F.col("best.near_n") >= times * F.col("n")
    found = materialise(
        counts.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, F.col("best.near_n")).alias("form_n"),
        )
    )
    roots = last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_words(docs: DataFrame) -> DataFrame:
    """Every occurrence of a word in the texts of ``docs``."""
    return docs.select(F.explode(letter_runs(F.col("text"))).alias("word"))
