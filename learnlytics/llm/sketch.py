"""Fast similarity sketching of word-shingle sets.

A sketch has ``SIZE`` coordinates. In round ``i`` of the first half, each element
of a set is hashed to one coordinate and to a value in [i, i + 1); a coordinate
keeps its least value. Rounds go on until every coordinate is filled. Should
some stay empty, round ``i`` of the second half puts all elements into
coordinate ``i``, so each one fills whatever the size of the set. The share of
equal coordinates of two sketches estimates the Jaccard similarity of the sets,
concentrated like a mean of independent draws.
"""

from __future__ import annotations

import numpy as np

from learnlytics.llm.hashing import FULL, U64, PrefixHash, mix, word_hashes

SIZE = 120
SHINGLE = 5


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and their offsets.

    A text of fewer than ``width`` words, but not none, has its whole word
    sequence as its only shingle; a text without words has an empty set.
    """
    words, before = word_hashes(data, offsets)
    count = np.diff(before)
    shingles = np.maximum(count - width + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(count)), shingles)
    total = np.concatenate([[0], np.cumsum(shingles)])
    start = before[:-1][owner] + np.arange(total[-1]) - total[:-1][owner]
    hashes = PrefixHash(words).slices(start, np.minimum(start + width, before[1:][owner]))
    for a, b in zip(total[:-1].tolist(), total[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(count)))]).astype(np.int64)


def sketches(items: np.ndarray, offsets: np.ndarray, size: int = SIZE) -> np.ndarray:
    """One row of ``size`` coordinates for each set; the row of an empty set is all ones."""
    sets = len(offsets) - 1
    out = np.full(sets * size, FULL, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    for turn in range(2 * size):
        if not len(items):
            break
        h = mix(items + U64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        if turn < size:
            place = ((h >> U64(32)) * U64(size) >> U64(32)).astype(np.int64)
        else:
            place = np.full(len(items), turn - size)
        value = (h & U64(0xFFFFFFFF)) | U64(turn << 32)
        np.minimum.at(out, owner * size + place, value)
        open_ = (out.reshape(sets, size) == FULL).any(axis=1)[owner]
        if not open_.all():
            items, owner = items[open_], owner[open_]
    return out.reshape(sets, size)
