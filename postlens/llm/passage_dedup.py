"""Removal of repeated passages: bytes covered by a long string that a document with a smaller id also holds.

All strings of ``MIN_BYTES`` bytes are compared, at any offset, without moving
one record per byte:

1. Every window of ``MIN_BYTES`` bytes is assigned the smallest hash among the
   short strings inside it. Equal windows get equal hashes, and neighbouring
   windows mostly share theirs, so a document becomes a few runs of windows.
2. Runs meet by that hash. A run whose whole text also occurs in a smaller
   document is removed at once. Many others share no more than the short string,
   which short hashes of the text on both sides of it tell. Where texts overlap
   in part, the run's text is fetched and its windows become suffixes to sort.
3. The suffix sort is a radix sort over the bytes themselves, several at a time.
   Suffixes that differ early drop out of it early.

Spark deals runs, texts and answers out by hash in packed blocks. Their number
follows the size of all texts, so a block stays small whatever the input's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.blocks import block_count, dealt, group_starts, packed, unpacked
from postlens.llm.byte_hashes import PrefixHashes, joined, mixed, rolling, sliding_minimum
from postlens.llm.expressions import read_table
from postlens.session import work_folder

MIN_BYTES = 50
# Short strings inside a window: longer ones make more runs, shorter ones more chance meetings.
GRAM = 16
# Window starts that are hashed at a time: few enough for a processor's cache, for texts of any length.
STRIDE = 1 << 16
# Windows after which a run in a text that repeats itself is cut.
LONG_RUN = 64

# ``before`` and ``after`` tell apart what stands beside the shared short string; 0 where no window reaches so far.
RUN = np.dtype([("key", "<u8"), ("text", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "<u4"), ("before", "<u2"), ("after", "<u2")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<u4"), ("count", "<u4")])
REQUEST = np.dtype([("doc", "<i8"), ("start", "<u4"), ("count", "<u4"), ("key", "<u8")])


def _doc_blocks(docs: np.ndarray, blocks: int) -> np.ndarray:
    return (mixed(docs.astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)


def _cuts(grams: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> list[int]:
    """Where to cut long runs, whose text repeats the same short string again and again.

    Cuts follow that string, so that copies of such a text fall into equal
    pieces wherever they begin, and most pieces are known without their text.
    """
    cuts = []
    ends = np.append(starts[1:], len(keys))
    for i in np.flatnonzero(ends - starts > 2 * LONG_RUN):
        after = starts[i] + 1 + np.flatnonzero(grams[starts[i] : ends[i]] == keys[starts[i]])
        at = 0
        while at < len(after):
            cuts.append(after[at])
            at = np.searchsorted(after, after[at] + LONG_RUN)
    return [x for x in cuts if x < len(keys)]


def _surroundings(grams: np.ndarray, hashes: PrefixHashes, keys: np.ndarray, start: np.ndarray, end: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Short hashes of the text before and after the short string that a run's windows share.

    A window reaches over half of its spare bytes to one side of that string at
    least. So equal windows, whose first such string stands at the same offset,
    belong to runs with an equal hash on one side. Runs whose windows have their
    first such string at different places get 0 for both.
    """
    spare = width - GRAM
    half = spare // 2
    at, open_ = start.copy(), np.arange(len(start))
    while (open_ := open_[grams[at[open_]] != keys[open_]]).size:
        at[open_] += 1
    single = end - 1 <= at
    sides = []
    for reached, low, high in ((at - start >= half, at - half, at), (at - end + 1 <= spare - half, at + GRAM, at + GRAM + half)):
        side, chosen = np.zeros(len(start), np.uint16), np.flatnonzero(single & reached)
        side[chosen] = mixed(hashes.of(low[chosen], high[chosen])) % np.uint64(65535) + np.uint64(1)
        sides.append(side)
    return sides[0], sides[1]


def _runs(text: np.ndarray, bounds: np.ndarray, docs: np.ndarray, width: int) -> np.ndarray:
    """Runs of neighbouring windows that share their smallest hash, for all texts of a batch."""
    found = [np.empty(0, RUN)]
    for first in range(0, max(len(text) - width + 1, 0), STRIDE):
        part = text[first : first + STRIDE + width - 1]
        grams = mixed(rolling(part, GRAM))
        keys = sliding_minimum(grams, width - GRAM + 1)
        new = np.append(True, keys[1:] != keys[:-1])
        starts_here = bounds[(bounds >= first) & (bounds < first + len(keys))] - first
        new[starts_here] = True
        new[_cuts(grams, keys, np.flatnonzero(new))] = True
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(keys))
        doc = np.searchsorted(bounds, start + first, "right") - 1
        end = np.minimum(end, bounds[doc + 1] - first - width + 1)
        start, end, doc = (x[end > start] for x in (start, end, doc))
        runs = np.empty(len(start), RUN)
        hashes = PrefixHashes(part)
        runs["key"], runs["text"] = keys[start], hashes.of(start, end + width - 1)
        runs["before"], runs["after"] = _surroundings(grams, hashes, keys[start], start, end, width)
        runs["doc"], runs["start"], runs["count"] = docs[doc], start + first - bounds[doc], end - start
        found.append(runs)
    return np.concatenate(found)


def _split_known(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs in order of key and text, apart: the smallest document of each text, and its copies in others."""
    runs = runs[np.lexsort((runs["doc"], runs["text"], runs["key"]))]
    starts = group_starts(runs["key"], runs["text"], runs["count"])
    smallest = np.repeat(runs["doc"][starts], np.diff(np.append(starts, len(runs))))
    first = np.zeros(len(runs), bool)
    first[starts] = True
    return runs[first | (runs["doc"] == smallest)], runs[runs["doc"] > smallest]


def _in_several_documents(docs: np.ndarray, *groups: np.ndarray) -> np.ndarray:
    """For each record whether those that agree with it in all ``groups`` belong to several documents."""
    several = np.zeros(len(docs), bool)
    if len(docs):
        order = np.lexsort(groups)
        starts = group_starts(*(x[order] for x in groups))
        differ = np.minimum.reduceat(docs[order], starts) != np.maximum.reduceat(docs[order], starts)
        several[order] = np.repeat(differ, np.diff(np.append(starts, len(docs))))
    return several


def _may_share_windows(runs: np.ndarray) -> np.ndarray:
    """Whether each run may hold a window that another document also holds, judged by the text beside the short string."""
    key, docs, before, after = (runs[x] for x in ("key", "doc", "before", "after"))
    unknown = np.isin(key, key[(before == 0) & (after == 0)])
    return (
        (before > 0) & _in_several_documents(docs, before, key)
        | (after > 0) & _in_several_documents(docs, after, key)
        | unknown & _in_several_documents(docs, key)
    )


def sort_suffixes(text: np.ndarray, at: np.ndarray, groups: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by group and then by their first ``width`` bytes, and number the different ones.

    A radix sort from the first byte on: each pass orders the suffixes that
    are still equal by as many of their next bytes as fit into one number beside
    their class. Every suffix must have ``width`` bytes. Returns the order and,
    for each suffix in it, the number of its class of equals.
    """
    order = np.argsort(groups)
    classes = _numbered(groups[order])
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    # The eight bytes from each place on, as one number.
    ahead = np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))
    done = 0
    while done < width and len(order):
        same = np.append(False, classes[1:] == classes[:-1])
        open_ = np.flatnonzero(same | np.append(same[1:], False))
        if not len(open_):
            break
        own = _numbered(classes[open_]).astype(np.uint64)
        taken = min((64 - int(own[-1]).bit_length()) // 8, width - done)
        keys = ahead[at[order[open_]] + done].astype(np.uint64) >> np.uint64(64 - 8 * taken) | own << np.uint64(8 * taken % 64)
        by_key = np.argsort(keys)
        order[open_] = order[open_[by_key]]
        keys = keys[by_key]
        new = np.append(True, classes[1:] != classes[:-1])
        new[open_[1:]] |= keys[1:] != keys[:-1]
        classes = np.cumsum(new) - 1
        done += taken
    return order, classes


def _numbered(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 for groups of equal neighbours."""
    return np.cumsum(np.append(False, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _repeated_windows(requests: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Spans of windows that a smaller document also holds, among runs given with their texts in a row."""
    counts = requests["count"].astype(np.int64)
    lengths = counts + width - 1
    begin = np.cumsum(lengths) - lengths
    grams = mixed(rolling(text, GRAM))
    anchors = np.flatnonzero(grams == np.repeat(requests["key"], lengths)[: len(grams)])
    run = np.repeat(np.arange(len(requests)), counts)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begin[run] + offset
    # Equal windows hold the shared short string at the same offset.
    ahead = (anchors[np.searchsorted(anchors, at)] - at).astype(np.uint64)
    order, classes = sort_suffixes(text, at, mixed(requests["key"][run] + ahead), width)
    docs = requests["doc"][run[order]]
    starts = group_starts(classes)
    smallest = np.minimum.reduceat(docs, starts)[classes]
    removed = np.zeros(len(at), bool)
    removed[order] = docs > smallest
    # A span ends where the next window stays or belongs to another run.
    joined_up = removed[1:] & removed[:-1] & (run[1:] == run[:-1])
    first = np.flatnonzero(removed & ~np.append(False, joined_up))
    last = np.flatnonzero(removed & ~np.append(joined_up, False)) + 1
    spans = np.empty(len(first), SPAN)
    spans["doc"], spans["count"] = requests["doc"][run[first]], last - first
    spans["start"] = requests["start"][run[first]] + offset[first]
    return spans


def _table(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names)


def _removed_spans(docs: DataFrame, width: int) -> tuple[DataFrame, int]:
    """Blocks of spans to remove, by block of documents, and the number of blocks."""
    spark = docs.sparkSession
    blocks = block_count(docs)

    def to_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, bounds = joined(batch.column("text"))
            runs, copies = _split_known(_runs(text, bounds, batch.column("doc_id").to_numpy(), width))
            for records, kind in ((runs, 0), (copies, 1)):
                where = (records["key"] % np.uint64(blocks)).astype(np.int64)
                rows = [(block, kind, packed(part[np.lexsort((part["start"], part["doc"]))])) for block, part in dealt(records, where)]
                yield pa.RecordBatch.from_pandas(_table(rows, ["block", "kind", "records"]), schema=runs_schema)

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        runs, copies = _split_known(unpacked(list(group.records[group.kind == 0]), RUN))
        copies = np.concatenate((copies, unpacked(list(group.records[group.kind == 1]), RUN)))
        rows = []
        for records, kind, dtype in ((copies, "span", SPAN), (runs[_may_share_windows(runs)], "request", REQUEST)):
            out = np.empty(len(records), dtype)
            for name in dtype.names:
                out[name] = records[name]
            out = out[np.lexsort((out["start"], out["doc"]))]
            rows += [(block, kind, packed(part)) for block, part in dealt(out, _doc_blocks(out["doc"], blocks))]
        return _table(rows, ["block", "kind", "records"])

    def fetch(texts: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        requests = unpacked(list(wanted.records), REQUEST)
        text_of = dict(zip(texts.doc_id, texts.text, strict=True))
        rows = []
        # Suffixes take far more memory than their texts, so they get more and smaller blocks.
        for block, part in dealt(requests, (requests["key"] % np.uint64(4 * blocks)).astype(np.int64)):
            text = b"".join(
                text_of[doc][start : start + count + width - 1]
                for doc, start, count in zip(part["doc"].tolist(), part["start"].tolist(), part["count"].tolist(), strict=True)
            )
            rows.append((block, packed(part), text))
        return _table(rows, ["block", "records", "text"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        requests = unpacked(list(group.records), REQUEST)
        spans = _repeated_windows(requests, np.frombuffer(b"".join(group.text), np.uint8), width)
        spans = spans[np.lexsort((spans["start"], spans["doc"]))]
        rows = [(block, "span", packed(part)) for block, part in dealt(spans, _doc_blocks(spans["doc"], blocks))]
        return _table(rows, ["block", "kind", "records"])

    runs_schema = pa.schema([("block", pa.int64()), ("kind", pa.int64()), ("records", pa.binary())])
    answers = "block long, kind string, records binary"
    folder = work_folder(spark, "repeated_passages")
    docs.select("doc_id", "text").mapInArrow(to_runs, "block long, kind long, records binary").groupBy(
        "block"
    ).applyInPandas(meet, answers).write.parquet(folder)
    met = spark.read.schema(answers).parquet(folder)
    fetched = (
        _text_blocks(docs, blocks)
        .groupBy("block")
        .cogroup(met.filter("kind = 'request'").groupBy("block"))
        .applyInPandas(fetch, "block long, records binary, text binary")
    )
    compared = fetched.groupBy("block").applyInPandas(compare, answers)
    return met.filter("kind = 'span'").union(compared), blocks


def _text_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Texts as bytes with the number of their block, as ``_doc_blocks`` gives it."""

    @F.pandas_udf("long")
    def block_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(_doc_blocks(doc_id.to_numpy(), blocks))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), block_of("doc_id").alias("block"))


def _whole_characters(text: bytes, gone: np.ndarray) -> np.ndarray:
    """``gone`` with every character of which a byte is gone."""
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(np.append(starts, len(text))))


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES, whole_characters: bool = False) -> DataFrame:
    """Texts without the bytes that a string of ``min_bytes`` bytes in a smaller document covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of
    bytes) and ``kept``, the remaining bytes in a row, for each row with a
    ``doc_id``. A null text counts as empty. Rows that share a ``doc_id`` are
    copies of one document and do not remove each other's text; if their texts
    differ, they keep all of it. A cut may split a character; with
    ``whole_characters`` such a character goes as a whole, so ``kept`` is a text.
    """
    known = docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull())
    spans, blocks = _removed_spans(known, min_bytes)

    def cut(texts: pd.DataFrame, removed: pd.DataFrame) -> pd.DataFrame:
        found = unpacked(list(removed.records), SPAN)
        found = found[np.argsort(found["doc"], kind="stable")]
        differing = texts.drop_duplicates(["doc_id", "text"]).doc_id
        differing = set(differing[differing.duplicated()])
        ids = texts.doc_id.to_numpy()
        low, high = (np.searchsorted(found["doc"], ids, side) for side in ("left", "right"))
        rows = []
        for doc, text, a, b in zip(ids.tolist(), texts.text, low, high, strict=True):
            if a == b or doc in differing:
                rows.append((doc, len(text), 0, 0, text))
                continue
            start = found["start"][a:b].astype(np.int64)
            depth = np.bincount(start, minlength=len(text) + 1) - np.bincount(
                start + found["count"][a:b] + min_bytes - 1, minlength=len(text) + 1
            )
            gone = np.cumsum(depth[: len(text)]) > 0
            if whole_characters:
                gone = _whole_characters(text, gone)
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((doc, len(text), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), kept))
        return _table(rows, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        _text_blocks(known, blocks)
        .groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, the repeated ones, their runs and the digest of the rest."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
