"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation should read ``system? (user assistant)+``, or be empty. It is
mended by the cheapest row of edits: (K)eep a turn, (R)erole it to user or
assistant, (D)elete it, or (I)nsert an empty one. Blank and repeated turns must go.

Each turn is a symbol: its role and its fault. The cheapest edits follow from
products of transfer matrices over (min, plus), four states each: nothing said yet,
system, user or assistant spoke last. Each entry holds a cost and the letters of
its edits. Most conversations are made of the same few stretches, so the symbols
are compressed by a Re-Pair grammar counted over all of them, and each rule's
matrix is worked out once, from those of its two parts, for all conversations.

Products can be taken in any grouping. So a long conversation is cut into segments
that different tasks reduce to a matrix each. What follows reads its turns as a
stream and holds only the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.frames import stored, whole_groups

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
#: Symbols are role * 3 + fault: roles system, user, assistant and others; faults none, to be deleted, cut off.
SYMBOLS = 12
WHITE = " \t\n\x0b\x0c\r"
#: A pair gets a rule when it makes up at least one in this many symbols.
RULE_SHARE = 500

Matrix = list[tuple[int, str] | None]
Rule = tuple[int, int]


def matrix(steps: dict[tuple[int, int], tuple[int, str]]) -> Matrix:
    return [steps.get((i, j)) for i in range(STATES) for j in range(STATES)]


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest way from each state to each other through ``a``, then ``b``; ties go to the least letters."""
    out: Matrix = []
    for i in range(0, STATES * STATES, STATES):
        for j in range(STATES):
            ways = [(x[0] + y[0], x[1] + y[1]) for x, y in zip(a[i : i + STATES], b[j::STATES]) if x and y]
            out.append(min(ways) if ways else None)
    return out


def joined(parts: list[Matrix]) -> Matrix:
    """The product of ``parts``, taken in pairs so that letters are copied few times."""
    while len(parts) > 1:
        parts = [product(*parts[k : k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
    return parts[0]


SAYS_USER = [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)]
STAYS = {(k, k): (0, "") for k in range(STATES)}
ONE_INSERT = STAYS | {step: (INSERT, "I") for step in [*SAYS_USER, (USER, ASSISTANT)]}
INSERTS = product(matrix(ONE_INSERT), matrix(ONE_INSERT))


def symbol_matrix(symbol: int) -> Matrix:
    """What can be done with a turn, inserts before it included."""
    role, fault = divmod(symbol, 3)
    steps = {(k, k): (DELETE, "D") for k in range(STATES)}
    if fault != 1:
        extra = CUT_OFF if fault == 2 else 0
        kept = {0: [(START, SYSTEM)], 1: SAYS_USER, 2: [(USER, ASSISTANT)]}.get(role, [])
        for step in [*SAYS_USER, (USER, ASSISTANT)]:
            steps[step] = (REROLE + extra, "R")
        steps |= {step: (KEEP + extra, "K") for step in kept}
    return product(INSERTS, matrix(steps))


def rule_matrices(rounds: list[list[Rule]]) -> list[Matrix]:
    """Matrices of all symbols and rules, each from those before it."""
    found = [symbol_matrix(k) for k in range(SYMBOLS)]
    for rules in rounds:
        found += [product(found[a], found[b]) for a, b in rules]
    return found


def encode(codes: np.ndarray, offsets: np.ndarray, rounds: list[list[Rule]]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences with every pair that has a rule replaced, round by round."""
    first = SYMBOLS
    for rules in rounds:
        if len(codes) < 2:
            break
        names = np.array([a << 32 | b for a, b in rules])
        order = np.argsort(names)
        pairs = codes[:-1] << 32 | codes[1:]
        at = np.minimum(np.searchsorted(names[order], pairs), len(rules) - 1)
        hit = names[order][at] == pairs
        ends = offsets[1:-1]
        hit[ends[(ends > 0) & (ends < len(codes))] - 1] = False
        # Of a run of one symbol every other pair counts.
        place = np.arange(len(pairs))
        new = np.ones(len(pairs), bool)
        new[1:] = ~(hit[1:] & hit[:-1])
        hit &= (place - np.maximum.accumulate(np.where(new, place, 0))) % 2 == 0
        codes = codes.copy()
        codes[:-1][hit] = first + order[at[hit]]
        left = np.concatenate([[True], ~hit])
        codes, offsets = codes[left], np.concatenate([[0], np.cumsum(left)])[offsets]
        first += len(rules)
    return codes, offsets


def frequent_rules(pairs: list[tuple[int, int, int]]) -> list[Rule]:
    """The most frequent pairs that can be replaced side by side: no symbol ends one and starts another."""
    total = sum(n for _, _, n in pairs)
    starts, ends, doubled, rules, covered = set(), set(), set(), [], 0
    for a, b, n in sorted(pairs, key=lambda p: (-p[2], p)):
        if n < max(2, total / RULE_SHARE):
            break
        free = a not in starts | ends | doubled if a == b else a not in ends | doubled and b not in starts | doubled
        if free:
            (doubled.add(a) if a == b else (starts.add(a), ends.add(b)))
            rules.append((a, b))
            covered += n
    return rules if covered > total / 20 else []


def sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    symbols = batch["symbols"].to_pylist()
    return np.frombuffer(b"".join(symbols), np.uint8).astype(np.int64), np.concatenate([[0], np.cumsum([len(s) for s in symbols])]).astype(np.int64)


def pair_counts(rounds: list[list[Rule]]) -> Callable:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, offsets = encode(*sequences(batch), rounds)
            inside = np.ones(len(codes), bool)
            inside[offsets[1:][offsets[1:] > 0] - 1] = False
            at = np.flatnonzero(inside)
            pairs, n = np.unique(codes[at] << 32 | codes[np.minimum(at + 1, len(codes) - 1)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)], ["a", "b", "n"])

    return counted


def grammar(segments: DataFrame) -> list[list[Rule]]:
    """Rules for the pairs of symbols that are frequent in all ``segments``, in rounds. Only pair counts reach the driver."""
    rounds: list[list[Rule]] = []
    while True:
        counts = segments.mapInArrow(pair_counts(rounds), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
        rules = frequent_rules([tuple(r) for r in counts.collect()])
        if not rules:
            return rounds
        rounds.append(rules)


def segments_of_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The symbols and faults of each conversation in each part of the sorted turns."""
    for table, _ in whole_groups(batches, ["part"]):
        marker = table["marker"].to_numpy()
        turns = np.flatnonzero(~marker)
        fresh = marker[turns - 1] & (turns > 0)  # a marker stands right before the first turn of its kind
        talk, role, blank, cut = (table[c].to_numpy()[turns] for c in ("talk", "kind", "blank", "cut"))
        repeated, cut = ~blank & ~fresh, ~blank & fresh & cut
        symbols = (3 * role + np.where(blank | repeated, 1, np.where(cut, 2, 0))).astype(np.uint8)
        first = np.flatnonzero(np.concatenate([[True], talk[1:] != talk[:-1]]))
        ends = np.append(first[1:], len(talk))
        sums = [pa.array(np.add.reduceat(flag.astype(np.int64), first)) for flag in (blank, repeated, cut)]
        texts = [symbols[a:b].tobytes() for a, b in zip(first.tolist(), ends.tolist())]
        part = np.full(len(first), table["part"][0].as_py())
        yield pa.RecordBatch.from_arrays(
            [pa.array(talk[first]), pa.array(part), pa.array(texts), *sums], ["talk", "part", "symbols", "blank", "repeated", "cut"]
        )


def segment_matrices(rounds: list[list[Rule]]) -> Callable:
    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = rule_matrices(rounds)
        found = cache(lambda codes: joined([known[c] for c in np.frombuffer(codes, np.int64).tolist()]))
        for batch in batches:
            codes, offsets = encode(*sequences(batch), rounds)
            cells = [found(codes[a:b].tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            costs = pa.array([[-1 if c is None else c[0] for c in m] for m in cells], pa.list_(pa.int64()))
            edits = pa.array([["" if c is None else c[1] for c in m] for m in cells], pa.list_(pa.string()))
            columns = [*(batch[c] for c in ("talk", "part", "blank", "repeated", "cut")), costs, edits]
            yield pa.RecordBatch.from_arrays(columns, ["talk", "part", "blank", "repeated", "cut", "costs", "edits"])
            found.cache_clear()

    return reduced


class Talk:
    """One conversation on its way through: first its segments, then its turns in order."""

    def __init__(self) -> None:
        self.conv_id, self.parts, self.faults = None, [], np.zeros(3, np.int64)
        self.cost, self.edits, self.at = 0, "", 0
        self.before, self.last_turn, self.first_turn, self.turns = None, None, None, 0
        self.illegal, self.awaits, self.digest = 0, "user", None

    def segment(self, costs: list[int], edits: list[str], faults: list[int]) -> None:
        self.parts.append([None if c < 0 else (c, e) for c, e in zip(costs, edits)])
        self.faults += faults

    def said(self, role: str, text: str, edit: str, turn: int | None) -> tuple:
        line = f"{role}:{text}"
        if self.digest is None:
            self.digest = hashlib.sha256(line.encode())
        else:
            self.digest.update(f"\n{line}".encode())
        self.awaits = "assistant" if role[:1] == "u" else "user"
        return self.conv_id, turn, role, text, edit

    def inserts(self) -> Iterator[tuple]:
        while self.edits[self.at : self.at + 1] == "I":
            self.at += 1
            yield self.said(self.awaits, "", "I", None)

    def turn(self, conv_id: object, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """The turns that stand in the repaired conversation up to this one."""
        if self.parts:
            ways = joined([*self.parts, INSERTS])
            self.cost, self.edits = min(w for w in (ways[START], ways[ASSISTANT]) if w)
            self.conv_id, self.parts = conv_id, []
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        yield from self.inserts()
        edit = self.edits[self.at]
        self.at += 1
        if edit != "D":
            yield self.said(role if edit == "K" else self.awaits, text, edit, turn)

    def report(self) -> tuple:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        digest = self.digest or hashlib.sha256()
        return self.conv_id, gaps, *self.faults.tolist(), self.illegal, self.cost, self.edits, digest.hexdigest()


def streamed(turns: bool, names: list[str], types: list[pa.DataType]) -> Callable:
    """Repaired turns, or a report a conversation, from segments and turns sorted by conversation."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        talk, name = Talk(), None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("talk", "costs", "edits", "faults", "conv_id", "turn", "role", "text"))):
                if row[0] != name:
                    if name is not None:
                        yield from talk.inserts() if turns else _finished(talk)
                    talk, name = Talk(), row[0]
                if row[1] is not None:
                    talk.segment(*row[1:4])
                else:
                    said = list(talk.turn(*row[4:]))
                    yield from said if turns else ()
        if name is not None:
            yield from talk.inserts() if turns else _finished(talk)

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(batches):
            held.append(row)
            size += 100 + len(row[3]) if turns else 200 + len(row[7])
            if size > 1 << 22:
                yield made(held)
                held, size = [], 0
        yield made(held)

    def made(held: list[tuple]) -> pa.RecordBatch:
        columns = zip(*held) if held else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return batched


def _finished(talk: Talk) -> list[tuple]:
    list(talk.inserts())
    return [talk.report()]


def _edited(turns: DataFrame, as_turns: bool, added: list[tuple[str, str, pa.DataType]]) -> DataFrame:
    id_type = turns.schema["conv_id"].dataType.simpleString()
    if id_type not in ("int", "bigint", "string"):
        raise TypeError(f"conv_id must be a whole number or a string, not {id_type}")
    turns = turns.select(
        F.xxhash64("conv_id").alias("talk"),
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    )
    order = ["talk", "turn", "role", "text"]
    initial = F.substring("role", 1, 1)
    spoken = F.btrim("text", F.lit(WHITE))
    # Equal turns differ in ``copy`` alone, so even a great many of them are dealt over all tasks.
    placed = stored(
        turns.withColumn("copy", F.monotonically_increasing_id())
        .orderBy(*order, "copy")
        .select(
            "talk",
            F.monotonically_increasing_id().alias("place"),
            F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("kind"),
            (spoken == "").alias("blank"),
            (~F.right(spoken, F.lit(1)).isin(".", "!", "?")).alias("cut"),
            F.xxhash64("role", "text").alias("said"),
        ),
        "turn-order",
    )
    first = placed.groupBy("talk", "said").agg(F.min("place").alias("place"))
    markers = first.select("talk", "place", F.lit(0).alias("kind"), F.lit(False).alias("blank"), F.lit(False).alias("cut"), F.lit(True).alias("marker"))
    marked = placed.drop("said").withColumn("marker", F.lit(False)).unionByName(markers).withColumn("part", F.shiftright("place", 33))
    segments = marked.repartition("part").sortWithinPartitions("part", "place", F.col("marker").desc())
    columns = "talk long, part long, symbols binary, blank long, repeated long, cut long"
    segments = stored(segments.mapInArrow(segments_of_symbols, columns), "turn-symbols")

    reduced = segments.mapInArrow(
        segment_matrices(grammar(segments)), "talk long, part long, blank long, repeated long, cut long, costs array<long>, edits array<string>"
    ).select("talk", "part", "costs", "edits", F.array("blank", "repeated", "cut").alias("faults"))
    both = turns.withColumn("part", F.lit(None).cast("long")).unionByName(reduced, allowMissingColumns=True)
    ordered = both.repartition("talk").sortWithinPartitions("talk", F.col("part").asc_nulls_last(), *order[1:])
    added = [("conv_id", id_type, {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[id_type]), *added]
    ddl = ", ".join(f"{name} {kind}" for name, kind, _ in added)
    return ordered.mapInArrow(streamed(as_turns, [a[0] for a in added], [a[2] for a in added]), ddl)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn``, ``role``, ``text`` and the ``edit`` of each turn that stays.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are read by ``turn``, null first, then by role and text. Null
    roles and texts count as one space. A role is known by its first letter.
    Inserted turns have no number. An empty table gives no rows.
    """
    return _edited(turns, True, [("turn", "long", pa.int64()), ("role", "string", pa.string()), ("text", "string", pa.string()), ("edit", "string", pa.string())])


def conversation_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is mended, one row each; see ``repaired_turns``.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    cannot follow each other. ``blank``, ``duplicate`` and ``truncated`` count turns
    by their first fault. ``audit`` has the letters of the edits, ``cost`` is their
    sum, and ``repaired_sha256`` covers the repaired lines ``role:text``.
    """
    longs = [(name, "long", pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return _edited(turns, False, [*longs, ("audit", "string", pa.string()), ("repaired_sha256", "string", pa.string())])
