"""The Jaccard self-join against all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from learnlytics.llm import jaccard_join
from learnlytics.llm.hashing import mix


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies with a growing number of changed words, a common passage, odd rows."""
    rng = random.Random(12)
    words = [f"w{k}" for k in range(3000)]
    passage = [rng.choice(words) for _ in range(40)]
    texts = []
    for size in [1, 2, 3, 4, 5, 6, 8, 10, 12, 14, 17, 20, 25, 30, 40, 60, 90, 130, 200, 300, 420] * 2:
        own = [rng.choice(words) for _ in range(size)]
        if rng.random() < 0.5:
            own[size // 2 : size // 2] = passage
        texts.append(" ".join(own))
        for changes in (0, 1, 1, 2, 3, 5, 8):
            copy = list(own)
            for _ in range(min(changes, max(1, len(own) // 25))):
                at = rng.randrange(len(copy) + 1)
                copy[at : at + rng.randint(0, 1)] = [rng.choice(words)] * rng.randint(0, 1)
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "One", "one", "a b c", "A  b\nc", "word " * 5000]
    rng.shuffle(texts)
    # ``node`` and ``key`` are extra columns whose names the operator uses itself.
    return [(3 * k, t, "x", 0) for k, t in enumerate(texts)] + [(None, "one", "x", 0), (6, texts[2], "x", 0)]


def all_pairs(rows, share):
    sets = []
    for _, text, _, _ in rows:
        own = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append({tuple(own[k : k + 4]) for k in range(max(len(own) - 3, min(len(own), 1)))})
    ids = [r[0] for r in rows]
    links = [
        (a, b)
        for a, x in enumerate(sets)
        for b, y in enumerate(sets[:a])
        if x and y and None not in (ids[a], ids[b]) and 100 * len(x & y) >= share * len(x | y)
    ]
    group, changed = list(ids), True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return sorted(((i, len(s), g) for i, s, g in zip(ids, sets, group)), key=str), links


@pytest.mark.parametrize(("share", "block"), [(85, 700_000), (80, 700_000), (85, 900)])
def test_groups_equal_all_pairs(spark, monkeypatch, rows, share, block):
    monkeypatch.setattr(jaccard_join, "FAMILY_BLOCK_SHINGLES", block)
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, key int").repartition(3)
    got = jaccard_join.jaccard_groups(docs, threshold=share / 100).collect()
    assert sorted(map(tuple, got), key=str) == all_pairs(rows, share)[0]


def test_linked_sets_share_a_key_that_neither_leaves_out():
    """Random sets right at the limit, where the fewest segments stay whole."""
    rng = np.random.default_rng(3)
    for share in (80, 85, 90):
        for size in [5, 7, 9, 12, 16, 22, 30, 45, 70, 100, 180, 400, 900]:
            for _ in range(60):
                extra = int(rng.integers(0, size * (100 - share) // share + 1))
                other = size + extra
                both = size - (jaccard_join.most_differences(size, other, share) - extra) // 2
                if 100 * both < share * (size + other - both):
                    continue
                codes = mix(rng.integers(0, 2**63, size + other - both, dtype=np.uint64))
                sets = [np.sort(codes[:size]), np.sort(codes[size - both :])]
                offsets = np.cumsum([0, *map(len, sets)])
                if both == size == other:
                    continue
                found = False
                for one in (False, True):
                    for two in (False, True):
                        keys, ends, _ = jaccard_join.segment_keys(np.concatenate(sets), offsets, share, one)
                        others, other_ends, _ = jaccard_join.segment_keys(np.concatenate(sets), offsets, share, two)
                        found |= bool(set(keys[: ends[1]].tolist()) & set(others[other_ends[1] :].tolist()))
                assert found, (share, size, other)


def test_empty_table(spark):
    assert jaccard_join.jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
