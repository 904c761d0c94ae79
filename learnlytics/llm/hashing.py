"""Vectorised string hashing over whole Arrow batches.

A batch of texts is one run of UTF-8 bytes. ``PrefixHash`` gives the hash of any
slice of it in constant time, so shingles, k-mers and windows of every document
are hashed without a Python loop over documents. All sums and products wrap at
64 bits. The constants are fixed: equal strings hash alike in every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
FULL = U64(0xFFFFFFFFFFFFFFFF)
BYTE_CODES = np.random.Generator(np.random.PCG64(20_240_229)).integers(0, 2**64, 256, dtype=np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_TABLE = LOWER.tobytes()

_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them is usable."""
    h = h ^ (h >> U64(32))
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(29)
    h *= U64(0xA0761D6478BD642F)
    h ^= h >> U64(32)
    return h


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, kept for the next batch."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), U64(base), np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


class PrefixHash:
    """Hashes of slices of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(BASE, len(codes)), out=self.sums[1:])
        self.shift = powers(BASE_INVERSE, len(codes) + 1)

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of ``[start, end)`` for each pair of positions."""
        return mix((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` codes from each position that has as many."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:-length]) * self.shift[: len(self.sums) - length] + U64(length))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts joined, and the offset of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words between white space, and the number of words before each text."""
    space = IS_SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[:-1] = space
    inside = ~space
    first = inside.copy()
    first[1:] &= space[:-1]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    first[starts] = inside[starts]
    edge[offsets] = True
    begin = np.flatnonzero(first)
    edges = np.flatnonzero(edge)
    end = edges[np.searchsorted(edges, begin, side="right")]
    hashes = PrefixHash(BYTE_CODES[LOWER[data]]).slices(begin, end)
    return hashes, np.searchsorted(begin, offsets)


def blocks(batch: pa.RecordBatch | pa.Table, column: str, limit: int = 1 << 20) -> list[pa.RecordBatch | pa.Table]:
    """The batch cut into runs of rows with about ``limit`` bytes of text each, to bound memory."""
    if not batch.num_rows:
        return []
    _, offsets = text_bytes(batch.column(column))
    part = offsets[:-1] // limit
    cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
