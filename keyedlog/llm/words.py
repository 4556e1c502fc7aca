"""Words of Arrow text columns as numpy arrays of hashes.

A word is a run of bytes other than space and the control characters tab to carriage return.
Texts are cut into blocks of about a megabyte, so the arrays stay small whatever the batch holds.
Two different words share a 64-bit hash with a chance of about one in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = U64(0xD1342543DE82EF95)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_LOWER = _CODES.copy()
_LOWER[65:91] = _CODES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.cumprod(out, dtype=U64)


class _Powers:
    """Powers of the base and of its inverse, grown to the longest block seen."""

    up = down = np.empty(0, U64)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * BLOCK_BYTES)
            cls.up, cls.down = powers(_BASE, size), powers(pow(_BASE, -1, 2**64), size)
        return cls.up, cls.down


@dataclass
class Words:
    """Words of consecutive rows: word ``i`` is ``data[starts[i]:ends[i]]``, and the words of
    row ``r`` are ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offset of each row in them; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, bytes and offsets of runs of rows with about ``size`` bytes each."""
    data, offsets = utf8(column)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        yield begin, end, data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin]
        begin = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the byte strings ``data[starts[i]:ends[i]]``."""
    up, down = _Powers.reach(len(data))
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((_LOWER if lower else _CODES)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Words of the rows that ``offsets`` cuts ``data`` into, with A-Z lower-cased on request."""
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.empty(0, U64), np.zeros(len(offsets), np.int64))
    space = _SPACE[data]
    opens, closes = np.ones(n, bool), np.ones(n, bool)
    opens[1:], closes[:-1] = space[:-1], space[1:]
    opens[offsets[:-1][offsets[:-1] < n]] = True
    closes[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(opens & ~space)
    ends = np.flatnonzero(closes & ~space) + 1
    return Words(data, starts, ends, span_hashes(data, starts, ends, lower), np.searchsorted(starts, offsets))


def word_blocks(column: pa.Array, lower: bool = True, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """First row, end row and words of each block of a text column."""
    for begin, end, data, offsets in text_blocks(column, size):
        yield begin, end, split_words(data, offsets, lower)


def sequences(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each ``k`` consecutive entries, wherever rows begin."""
    n = max(0, len(hashes) - k + 1)
    out = hashes[:n].copy()
    for j in range(1, k):
        out = out * _STEP + hashes[j:n + j]
    return mix(out + U64(k))


def shingle_sets(words: Words, k: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``k``-word shingles of each row.  A row with fewer words
    has its whole sequence as its only shingle, and one without words has none."""
    hashes = sequences(words.hashes, k)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= k:
            own = np.sort(hashes[a:b - k + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            yield sequences(words.hashes[a:b], b - a) if b > a else hashes[:0]
