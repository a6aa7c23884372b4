"""Vectorised hashing of byte strings: polynomial hashes modulo 2**64 over numpy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# Powers of each base that a process keeps: 2 MB.
KNOWN_POWERS = 1 << 18


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a text column in one array, and where each value starts, with the end last."""
    values = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    values = pa.concat_arrays([values.cast(pa.large_binary())])
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = values.buffers()[2]
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[bounds[0] : bounds[-1]], bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can order or partition."""
    out = values ^ (values >> np.uint64(32))
    for _ in range(2):
        out = out * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base**0, base**1, ...`` modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=2)
def _first_powers(base: np.uint64) -> np.ndarray:
    return powers(base, KNOWN_POWERS)


def _known_powers(base: np.uint64, count: int) -> np.ndarray:
    """As ``powers``, kept for the next short text."""
    return _first_powers(base)[:count] if count <= KNOWN_POWERS else powers(base, count)


def rolling(text: np.ndarray, width: int) -> np.ndarray:
    """Hash of every substring of ``width`` bytes, built from substrings of doubling length."""
    part, size, out, done = text.astype(np.uint64) + np.uint64(1), 1, None, 0
    while size <= width:
        if width & size:
            out = part if out is None else part[: len(part) - done] * _power(done) + out[size:]
            done += size
        part = part[: len(part) - size] * _power(size) + part[size:]
        size *= 2
    return out


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(BASE), exponent, 1 << 64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[: len(values) - size], values[size:]), size * 2
    return values if size == width else np.minimum(values[: len(values) - (width - size)], values[width - size :])


class PrefixHashes:
    """Hashes of any substring of one text in constant time."""

    def __init__(self, text: np.ndarray):
        terms = text.astype(np.uint64)
        terms += np.uint64(1)
        terms *= _known_powers(BASE, len(text))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])
        self.inverses = _known_powers(INVERSE, len(text) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverses[start]
