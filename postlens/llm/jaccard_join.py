"""Near-duplicate documents: an exact similarity join on sets of word 5-grams.

Two sets whose Jaccard similarity reaches the threshold share many of their
first tokens under any global order of all tokens. Each set therefore sends
only such a prefix, under several orders, and a pair becomes a candidate when
it shares enough tokens in the prefixes of every order. Frequent tokens come
last in each order, so most prefixes hold rare tokens.

Tokens that many sets share would make too many pairs. The sets that such
tokens tie together form a family, whose members are compared by matrix
products in blocks. Equal sets are compared once. All candidates are verified
on whole texts, and the links become components.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.blocks import block_count, dealt, group_starts, packed, unpacked
from postlens.llm.byte_hashes import BASE, PrefixHashes, joined, mixed, powers
from postlens.llm.components import connected_components
from postlens.llm.expressions import read_table
from postlens.session import materialise, work_folder

WORDS = 5
PERCENT = 80
# Seeds of the global token orders.
ORDERS = (0x243F6A8885A308D3, 0x13198A2E03707344)
# At most so many frequent tokens are told to every task; others count as rare, which only costs time.
FREQUENT = 1 << 22
# Tokens in the prefixes of more sets than this tie them into a family.
SMALL_GROUP = 24
FAMILY_BLOCK = 512
# Which bytes belong to words.
INSIDE = bytes(x not in b"\t\n\v\f\r " for x in range(256))
# Words that are hashed at a time: few enough for a processor's cache.
PIECE = 1 << 13
PRINT = np.dtype([("print", "<i8")])
POSTING = np.dtype([("token", "<u8"), ("set", "<i8"), ("size", "<u4"), ("order", "u1")])


def shingles(text: np.ndarray, bounds: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different word n-grams of each text, ascending within a text, and the text each belongs to.

    A to Z count as lower case. A text with fewer words has one n-gram, all of them.
    """
    raw = text.tobytes()
    text, inside = np.frombuffer(raw.lower(), np.uint8), np.frombuffer(raw.translate(INSIDE), bool)
    begins, ends = np.zeros(len(text) + 1, bool), np.zeros(len(text) + 1, bool)
    begins[1:-1] = inside[1:] > inside[:-1]
    inner = bounds[:-1][bounds[:-1] < len(text)]
    begins[inner] = inside[inner]
    ends[1:-1] = inside[:-1] & (begins[1:-1] | ~inside[1:])
    ends[len(text)] = len(text) > 0 and inside[-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    # Words past the last one count as zeros.
    hashes = np.zeros(len(start) + words, np.uint64)
    for at in range(0, len(start), PIECE):
        s, e = start[at : at + PIECE], end[at : at + PIECE]
        hashes[at : at + len(s)] = mixed(PrefixHashes(text[s[0] : e[-1]]).of(s - s[0], e - s[0]))
    factors = powers(BASE, words)
    total = np.empty(len(start), np.uint64)
    for at in range(0, len(start), PIECE):
        count = min(PIECE, len(start) - at)
        total[at : at + count] = mixed(sum(hashes[at + j : at + j + count] * factors[j] for j in range(words)))
    first = np.searchsorted(start, bounds)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < words))
    own = np.arange(words) < counts[short, None]
    total[first[short]] = mixed((hashes[first[short, None] + np.arange(words)] * factors * own).sum(1, dtype=np.uint64))
    sizes = np.where(counts < words, np.minimum(counts, 1), counts - words + 1)
    owner = np.repeat(np.arange(len(counts)), sizes)
    total = total[np.arange(len(owner)) + np.repeat(first[:-1] - np.cumsum(sizes) + sizes, sizes)]
    _sort_within(total, sizes)
    keep = group_starts(owner, total) if len(total) else np.zeros(0, int)
    return total[keep], owner[keep]


def _sort_within(values: np.ndarray, sizes: np.ndarray) -> None:
    """Sort each text's values in place; ``sizes`` tells how many each has. Many short sorts are faster than one long."""
    ends = np.cumsum(sizes)
    for low, high in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
        values[low:high].sort()


def _identities(tokens: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """A 63-bit name for each text's set, equal for equal sets, and its size."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(tokens + np.uint64(7)), dtype=np.uint64)))
    sizes = np.bincount(owner, minlength=count)
    ends = np.cumsum(sizes)
    return (mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)) >> np.uint64(1)).astype(np.int64), sizes


def _batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that several joins will copy, made small once."""
    for batch in batches:
        texts = [zlib.compress((x or "").encode(), 1) for x in batch.column("text").to_pylist()]
        yield _frame(set=batch.column("set"), text=pa.array(texts, pa.binary()))


def _restored(texts) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of compressed texts."""
    return shingles(*joined(pa.array([zlib.decompress(x) for x in texts], pa.binary())))


def _frame(**columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x) for x in columns.values()], list(columns))


def _sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``set`` (the name of its set of n-grams) and ``size``."""

    def run(batches):
        for batch in _batches(batches):
            text, bounds = joined(batch.column("text"))
            names, sizes = _identities(*shingles(text, bounds), len(bounds) - 1)
            yield _frame(doc_id=batch.column("doc_id"), set=names, size=sizes)

    return docs.mapInArrow(run, "doc_id long, set long, size long")


def _prints(tokens: np.ndarray, blocks: int) -> np.ndarray:
    """Short names of tokens, the number of their block in the upper half."""
    return (tokens % np.uint64(blocks)) << np.uint64(32) | tokens >> np.uint64(32)


def _frequent(docs: DataFrame, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Prints of the most frequent tokens in ascending order, and the rank class of each; a table of bounded size.

    Every token is counted over the whole corpus: the larger that is, the more
    tokens are frequent in it and still rare in each batch.
    """

    def run(batches):
        for batch in _batches(batches, 4000):
            prints = np.sort(_prints(shingles(*joined(batch.column("text")))[0], blocks))
            found = np.empty(len(prints), PRINT)
            found["print"] = prints & np.uint64(0xFFFFFFFF)
            rows = [(k, packed(x)) for k, x in dealt(found, (prints >> np.uint64(32)).astype(np.int64))]
            yield _frame(block=np.array([k for k, _ in rows], np.int64), records=pa.array([x for _, x in rows], pa.binary()))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        values, counts = np.unique(unpacked(list(group.records), PRINT)["print"], return_counts=True)
        often = counts > SMALL_GROUP
        return pd.DataFrame({"token": values[often].astype(np.int64) + (int(group.block.iloc[0]) << 32), "n": counts[often]})

    counted = docs.mapInArrow(run, "block long, records binary").groupBy("block").applyInPandas(count, "token long, n long")
    # How many tokens there are of each frequency, roughly; so only those that count reach the driver.
    level = F.floor(8 * F.log2("n"))
    counted = materialise(counted)
    levels = counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).toPandas()
    told = levels.level[levels["count"].cumsum() <= FREQUENT]
    top = counted.filter(level >= F.lit(int(told.min()) if len(told) else 1 << 30)).toPandas()
    tokens = top.token.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.log2(top.n.to_numpy(float)).astype(np.uint8)[order]


def _required(size: np.ndarray) -> np.ndarray:
    """Tokens that a pair must share inside its prefixes."""
    return 1 + size // 20


def _candidates(docs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets to verify, and ties of families, told apart by ``tie``."""
    blocks = block_count(docs)
    frequent, classes = _frequent(docs, blocks)

    def prefixes(batches):
        for batch in _batches(batches, 2000):
            text, bounds = joined(batch.column("text"))
            tokens, owner = shingles(text, bounds)
            names, sizes = _identities(tokens, owner, len(bounds) - 1)
            new = np.zeros(len(names), bool)
            new[np.unique(names, return_index=True)[1]] = True
            tokens, owner = tokens[new[owner]], owner[new[owner]]
            heavy = np.zeros(len(tokens), np.uint64)
            if len(frequent):
                prints = _prints(tokens, blocks)
                at = np.minimum(np.searchsorted(frequent, prints), len(frequent) - 1)
                heavy = np.where(frequent[at] == prints, classes[at].astype(np.uint64) + np.uint64(1), np.uint64(0))
            heavy <<= np.uint64(58)
            sizes = np.where(new, sizes, 0)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            size = sizes[owner]
            kept = place < size + (-size * percent // 100) + _required(size)
            found = []
            for number, seed in enumerate(ORDERS):
                rank = (mixed(tokens ^ np.uint64(seed)) >> np.uint64(6)) | heavy
                _sort_within(rank, sizes)
                part = np.empty(int(kept.sum()), POSTING)
                # The rank stands for the token. Its 48 bits tell tokens apart well enough; a mix-up only adds a candidate.
                part["token"], part["order"] = (rank[kept] >> np.uint64(10)) & np.uint64((1 << 48) - 1), number
                part["set"], part["size"] = names[owner[kept]], size[kept]
                found.append(part)
            found = np.concatenate(found)
            rows = [(k, packed(x)) for k, x in dealt(found, (found["token"] % np.uint64(blocks)).astype(np.int64))]
            yield _frame(block=np.array([k for k, _ in rows], np.int64), records=pa.array([x for _, x in rows], pa.binary()))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        x = unpacked(list(group.records), POSTING)
        x = x[np.lexsort((x["set"], x["token"], x["order"]))]
        x = x[group_starts(x["order"], x["token"], x["set"])]
        starts = group_starts(x["order"], x["token"])
        sizes = np.diff(np.append(starts, len(x)))
        group_size, first = np.repeat(sizes, sizes), np.repeat(x["set"][starts], sizes)
        tied = (group_size > SMALL_GROUP) & (x["set"] != first)
        ties = np.unique(np.stack((first[tied], x["set"][tied])), axis=1)
        x, sizes = x[group_size <= SMALL_GROUP], sizes[sizes <= SMALL_GROUP]
        last = np.repeat(np.cumsum(sizes), sizes)
        pairs = []
        for step in range(1, SMALL_GROUP):
            i = np.flatnonzero(np.arange(len(x)) + step < last)
            a, b = x[i], x[i + step]
            low, high = np.minimum(a["size"], b["size"]), np.maximum(a["size"], b["size"])
            near = 100 * low.astype(np.int64) >= percent * high.astype(np.int64)
            pairs.append(np.stack((a["set"], b["set"], a["order"], low))[:, near])
        pairs, shared = np.unique(np.concatenate(pairs, axis=1), axis=1, return_counts=True)
        return pd.DataFrame({
            "a": np.concatenate((ties[0], pairs[0])), "b": np.concatenate((ties[1], pairs[1])),
            "order": np.concatenate((np.full(ties.shape[1], -1), pairs[2])), "low": np.concatenate((ties[0] * 0, pairs[3])),
            "shared": np.concatenate((ties[0] * 0, shared)),
        })

    met = docs.mapInArrow(prefixes, "block long, records binary").groupBy("block").applyInPandas(
        meet, "a long, b long, order long, low long, shared long"
    )
    folder = work_folder(docs.sparkSession, "similar_sets")
    met.groupBy("a", "b", "order", "low").agg(F.sum("shared").alias("shared")).groupBy("a", "b", "low").agg(
        F.bool_or(F.col("order") == -1).alias("tie"),
        F.count_if((F.col("order") >= 0) & (F.col("shared") >= 1 + F.expr("low div 20"))).alias("orders"),
    ).filter(F.col("tie") | (F.col("orders") == len(ORDERS))).select("a", "b", "tie").write.parquet(folder)
    return docs.sparkSession.read.schema("a long, b long, tie boolean").parquet(folder)


def _linked(texts: list[bytes], percent: int) -> np.ndarray:
    """For each text the first one that links join it to, comparing all of them by blocks of tokens."""
    tokens, owner = _restored(texts)
    sizes = np.bincount(owner, minlength=len(texts))
    values, column, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    shared = counts[column] > 1
    column, owner = number[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(texts), len(texts)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (at, at + 4096))
        block = np.zeros((len(texts), 4096), np.float32)
        block[owner[low:high], column[low:high] - at] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    near = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(near, True)
    labels = np.arange(len(texts))
    while True:
        lower = np.where(near, labels, len(texts)).min(1)
        if (lower == labels).all():
            return labels
        labels = lower


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Two documents are linked when the Jaccard similarity of their sets of word
    5-grams is at least ``percent`` per cent. A null text, or one without
    words, has an empty set and no links. Rows that repeat a ``doc_id`` get the
    component of their own text; rows without one are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id IS NOT NULL")
    folder = work_folder(spark, "document_sets")
    _sets(docs).write.parquet(folder)
    sets = spark.read.schema("doc_id long, set long, size long").parquet(folder)
    found = _candidates(docs, percent)
    families = connected_components(found.filter("tie").select("a", "b"))
    families = families.union(families.select("component", "component").distinct()).toDF("set", "family")
    pairs = found.filter("NOT tie").select("a", "b")
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).union(families.select("set")).distinct()
    chosen = sets.join(wanted, "set").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    texts_at = work_folder(spark, "set_texts")
    docs.join(chosen, "doc_id").dropDuplicates(["set"]).select("set", "text").mapInArrow(
        _compressed, "set long, text binary"
    ).write.parquet(texts_at)
    texts = spark.read.schema("set long, text binary").parquet(texts_at)

    counts = families.groupBy("family").agg(F.ceil(F.count("*") / FAMILY_BLOCK).alias("n"))
    grid = (
        families.join(counts, "family")
        .withColumn("own", F.pmod(F.xxhash64("set"), F.col("n")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
        .select("set", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        names = group.set.to_numpy()
        return pd.DataFrame({"a": names, "b": names[_linked(list(group.text), percent)]})

    def verify(batches):
        for batch in _batches(batches, 500):
            x, y = (_restored(batch.column(name).to_pylist()) for name in ("x", "y"))
            count = batch.num_rows
            sizes = [np.bincount(owner, minlength=count) for _, owner in (x, y)]
            tokens, owner = np.concatenate((x[0], y[0])), np.concatenate((x[1], y[1]))
            order = np.lexsort((tokens, owner))
            tokens, owner = tokens[order], owner[order]
            both = np.bincount(owner[1:][(tokens[1:] == tokens[:-1]) & (owner[1:] == owner[:-1])], minlength=count)
            near = 100 * both >= percent * (sizes[0] + sizes[1] - both)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    within = grid.join(texts, "set").groupBy("family", "i", "j").applyInPandas(compare, "a long, b long")
    between = (
        pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")
    )
    linked = connected_components(within.union(between)).withColumnRenamed("node", "set")
    grouped = sets.join(linked, "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = grouped.filter("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return similar_documents(read_table(spark, folder, "documents"))
