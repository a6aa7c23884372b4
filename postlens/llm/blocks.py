"""Records in packed blocks: many small records travel through a shuffle as a few compact rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text per block, about.
TEXT_PER_BLOCK = 1 << 24
# Fields that neighbouring records share or nearly share; they travel as differences.
OWNERS = ("doc", "set", "print")


def block_count(docs: DataFrame) -> int:
    """Blocks to deal the records of all texts into, and at least as many as Spark's shuffles have partitions."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TEXT_PER_BLOCK))


def packed(records: np.ndarray) -> bytes:
    """Records column by column with their fields' bytes apart and repeated values as zeros, which compress well."""
    parts = []
    for name in records.dtype.names:
        column = np.ascontiguousarray(records[name])
        if name in OWNERS:
            column = np.diff(column, prepend=0)
        parts.append(column.view(np.uint8).reshape(len(column), -1).T.tobytes())
    return b"".join(parts)


def unpacked(blocks: list[bytes], dtype: np.dtype) -> np.ndarray:
    out = []
    for block in blocks:
        count, at = len(block) // dtype.itemsize, 0
        records = np.empty(count, dtype)
        for name in dtype.names:
            size = dtype[name].itemsize
            column = np.frombuffer(block, np.uint8, count * size, at).reshape(size, count)
            column = np.ascontiguousarray(column.T).view(dtype[name]).reshape(count)
            records[name] = np.cumsum(column) if name in OWNERS else column
            at += count * size
        out.append(records)
    return np.concatenate(out) if out else np.empty(0, dtype)


def dealt(records: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Records by block number, in their order."""
    order = np.argsort(blocks, kind="stable")
    records, blocks = records[order], blocks[order]
    cuts = np.flatnonzero(np.diff(blocks)) + 1
    for part, block in zip(np.split(records, cuts), blocks[np.append(0, cuts)] if len(blocks) else [], strict=False):
        yield int(block), part


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """Starts of the groups of equal neighbours."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)
