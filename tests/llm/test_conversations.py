"""The repair of conversations against a search over all edits, on small made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from learnlytics.llm import conversations


def cheapest(symbols):
    """The least (cost, letters) over all edits of (role initial, fault), by a search in order of cost."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, last = heapq.heappop(queue)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(symbols) and last in ("", "a"):
            return cost, letters
        following = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 2, letters + "I", at, following))
        if at < len(symbols):
            role, fault = symbols[at]
            heapq.heappush(queue, (cost + 3, letters + "D", at + 1, last))
            if fault != "must go":
                extra = fault == "cut"
                heapq.heappush(queue, (cost + 2 + extra, letters + "R", at + 1, following))
                if role == following or role == "s" and last == "":
                    heapq.heappush(queue, (cost + extra, letters + "K", at + 1, role))


def plain_report(rows):
    talks = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in talks.items():
        turns.sort()
        seen, symbols, count = set(), [], {"blank": 0, "repeated": 0, "cut": 0}
        for _, _, role, text in turns:
            spoken = text.strip(" \t\n\x0b\x0c\r")
            fault = "blank" if not spoken else "repeated" if (role, text) in seen else None if re.search("[.!?]$", spoken[-1]) else "cut"
            seen.add((role, text))
            if fault:
                count[fault] += 1
            symbols.append((role[:1], "must go" if fault in ("blank", "repeated") else fault))
        cost, letters = cheapest(symbols)
        lines, last, rest = [], "", iter(turns)
        for letter in letters:
            role, text = ("", "") if letter == "I" else next(rest)[2:]
            if letter != "D":
                role = role if letter == "K" else "assistant" if last == "u" else "user"
                last = role[:1]
                lines.append(f"{role}:{text}")
        numbers = [t for known, t, _, _ in turns if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out[conv] = (gaps, *count.values(), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest(), lines)
    return out


@pytest.fixture(scope="module")
def rows():
    """Chat turns made up for the test, with every fault, repeated and missing numbers, nulls and a long talk."""
    rng = random.Random(8)
    texts = ["Hello.", "Why?", "Because!", "no end", "", " \t", None, "Ünï ok. ", "one", "two.", "three"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    out = [(c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for c in range(150) for _ in range(rng.randint(1, 9))]
    out += [(c, t, ("user", "assistant")[t % 2], f"text {c} {t}.") for c in range(200, 260) for t in range(rng.randint(1, 8))]
    out += [(None, t, "user", f"{t}.") for t in range(3)] + [(999, t, rng.choice(roles), f"{t} {rng.choice(texts)}") for t in range(1200)]
    return out + out[:40]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_reports_equal_a_search_over_all_edits(spark, rows, kind):
    named = [(c if c is None or kind == "long" else str(c), t, r, x, 1) for c, t, r, x in rows]
    turns = spark.createDataFrame(named, f"conv_id {kind}, turn long, role string, text string, talk int").repartition(5)
    expected = plain_report([r[:4] for r in named])
    got = {r.conv_id: tuple(r)[1:] for r in conversations.conversation_report(turns).collect()}
    assert got == {c: e[:-1] for c, e in expected.items()}
    repaired = {}
    for r in conversations.repaired_turns(turns).collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired == {c: e[-1] for c, e in expected.items() if e[-1]}


def test_rules_keep_the_product():
    rng = np.random.default_rng(5)
    codes = np.concatenate([rng.integers(0, 12, 60), np.tile([3, 6], 40), np.full(21, 4), rng.integers(3, 7, 60)])
    offsets = np.array([0, 0, 13, 14, 60, 139, 161, len(codes), len(codes)])
    rounds = []
    while True:
        now, ends = conversations.encode(codes, offsets, rounds)
        pairs = {}
        for a, b in zip(ends, ends[1:]):
            for pair in zip(now[a:b].tolist(), now[a + 1 : b].tolist()):
                pairs[pair] = pairs.get(pair, 0) + 1
        rules = conversations.frequent_rules([(*p, n) for p, n in pairs.items()])
        if not rules:
            break
        rounds.append(rules)
    assert len(rounds) > 2 and len(now) < len(codes) / 2
    known = conversations.rule_matrices(rounds)
    for a, b, c, d in zip(offsets, offsets[1:], ends, ends[1:]):
        if b > a:
            assert conversations.joined([known[k] for k in codes[a:b]]) == conversations.joined([known[k] for k in now[c:d]])


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.conversation_report(none).count() == conversations.repaired_turns(none).count() == 0
