"""A class-based n-gram language model with exchange clustering.

Words belong to classes. The probability of a word after another is that of its
class after the other's class, times that of the word within its class:
p(w | v) = p(class(w) | class(v)) * p(w | class(w)).

Every training word is placed by exchange clustering. A first grouping, of the
commonest words one by one and of the others by their last two bytes, gives each
word a class to start from. The texts are then stored as word numbers. Turn by turn,
one of ``PARTS`` parts of the ``HEAD`` commonest words has its neighbours counted by
class, and these words move in parallel to the classes that raise the likelihood of
the training bigrams most. This goes on until a round over all parts gains little.
All rarer words follow, each placed by its own neighbours. Tasks hold only the table
of class pairs, the classes of the head and of word endings, and the counts of one
part of the head. Rarer words are joined. Words that training has not seen take the
class that most words with their ending have.

Words are known by 64-bit hashes. Lower-casing covers A-Z; words stand between
ASCII white space; every text ends with one end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.frames import stored, whole_groups
from learnlytics.llm.hashing import IS_SPACE, LOWER, blocks, mix, text_bytes, word_hashes
from learnlytics.sources.tables import read_table

COMMON_WORDS = 384
ENDINGS = 127
UNITS = COMMON_WORDS + ENDINGS + 2
CLASSES = 48
ROUNDS = 8
#: Most words whose counts and classes are sent to every task, the commonest ones.
HEAD = 1 << 19
#: Parts of the head that move in turn. A task counts the neighbours of one part at a time.
PARTS = 4
#: Rounds go on while one raises the log-likelihood by this much a token.
LEAST_GAIN = 0.02
#: What a word must gain to leave the class it started in: the cost of naming another. Else every
#: word seen once or twice would fit its class to chance, and texts outside training score worse.
NAMING = float(np.log(CLASSES))
#: Slots of a word's neighbour counts: by class of the next word, by class of the one before, the word itself.
BEFORE, SAME, SLOTS = CLASSES, 2 * CLASSES, 2 * CLASSES + 1
WORDS_AT_ONCE = 512
TOKENS_AT_ONCE = 1 << 22
#: Added to every count within a class, unseen words included.
PSEUDO = 0.5
END = np.uint64(0x0E0D).view(np.int64)
END_ENDING = 1 << 16


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of each token, the end tokens included, and the offsets of the texts."""
    data, offsets = text_bytes(column)
    words, before = word_hashes(data, offsets)
    ends = before[1:] + np.arange(len(before) - 1)
    hashes = np.full(len(words) + len(ends), END)
    endings = np.full(len(hashes), END_ENDING)
    inner = np.ones(len(hashes), bool)
    inner[ends] = False
    hashes[inner] = words.view(np.int64)
    last = word_last_bytes(data, offsets)
    endings[inner] = last
    return hashes, endings, np.concatenate([[0], ends + 1])


def word_last_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The last two lower-cased bytes of each word as a number below 65,536."""
    inside = ~IS_SPACE[data]
    stop = np.ones(len(data), bool)
    stop[:-1] = ~inside[1:]
    stop[offsets[1:][offsets[1:] > 0] - 1] = True
    last = np.flatnonzero(inside & stop)
    low = LOWER[data].astype(np.int64)
    return np.where(last > 0, low[np.maximum(last - 1, 0)], 0) * 256 + low[last]


@dataclass
class ClassModel:
    """What every task needs: the common words with their counts and classes, and the classes' probabilities."""

    head: np.ndarray
    head_count: np.ndarray
    head_class: np.ndarray
    class_of_ending: np.ndarray
    transition: np.ndarray
    class_size: np.ndarray
    total: int
    distinct: int


def look_up(head: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted ``head``, -1 for words that are not in it."""
    if not len(head):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(head, hashes), len(head) - 1)
    return np.where(head[at] == hashes, at, -1)


def weight(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(table: np.ndarray) -> float:
    """What the classes add to the log-likelihood of the bigrams."""
    return float(weight(table).sum() - weight(table.sum(axis=0)).sum() - weight(table.sum(axis=1)).sum())


def exchange_clusters(bigrams: np.ndarray, classes: int, rounds: int = ROUNDS, fixed: tuple[int, ...] = ()) -> np.ndarray:
    """The class of each unit. ``bigrams`` counts unit pairs; ``fixed`` units keep classes of their own."""
    f = weight
    size = bigrams.sum(axis=0) + bigrams.sum(axis=1)
    free = classes - len(fixed)
    found = np.zeros(len(bigrams), np.int64)
    movable = [u for u in np.argsort(-size, kind="stable").tolist() if u not in fixed]
    for k, u in enumerate(movable):
        found[u] = k % free
    for k, u in enumerate(fixed):
        found[u] = free + k
    member = np.eye(classes)[found]
    table = member.T @ bigrams @ member
    for _ in range(rounds):
        moved = 0
        for u in movable:
            own = found[u]
            out, into, self_ = member.T @ bigrams[u], member.T @ bigrams[:, u], bigrams[u, u]
            out[own] -= self_
            into[own] -= self_
            table[own] -= out
            table[:, own] -= into
            table[own, own] -= self_
            # Whatever the new class, other classes keep their bigrams with the unit.
            rows, columns = table.sum(axis=1) + into, table.sum(axis=0) + out
            gain = (f(table + out) - f(table)).sum(axis=1) + (f(table + into[:, None]) - f(table)).sum(axis=0)
            corner = np.diag(table)
            gain += f(corner + out + into + self_) - f(corner + out) - f(corner + into) + f(corner)
            gain -= f(rows + out.sum() + self_) - f(rows) + f(columns + into.sum() + self_) - f(columns)
            best = int(np.argmax(gain[:free]))
            if gain[best] <= gain[own] + 1e-9:
                best = own
            table[best] += out
            table[:, best] += into
            table[best, best] += self_
            member[u, own], member[u, best] = 0, 1
            moved += best != own
            found[u] = best
        if not moved:
            break
    return found


def best_classes(table: np.ndarray, own: np.ndarray, word: np.ndarray, slot: np.ndarray, n: np.ndarray, home: np.ndarray | None = None) -> np.ndarray:
    """The class for each word that raises the likelihood most if only this word moves.

    ``own`` has the classes of the words; ``word`` (ascending), ``slot`` and ``n``
    are their neighbour counts. ``table`` counts class pairs. Its last class is fixed.
    Any class but a word's ``home``, if given, costs ``NAMING``.
    """
    classes, size = len(table), len(own)
    dense = np.zeros((size, 2 * classes + 1))
    dense[word, slot] = n
    after, before, self_ = dense[:, :classes], dense[:, classes:-1], dense[:, -1]
    gain = np.zeros((size, classes))
    for counts, others, first, pairs in ((after, before, 0, table.T), (before, after, classes, table)):
        # Only classes that a word has as neighbours change the sum; the table is taken without the word.
        at = (slot >= first) & (slot < first + classes)
        i, k, own_n = word[at], slot[at] - first, n[at].astype(float)
        if not len(i):
            continue
        base = pairs[k].astype(float)
        base[np.arange(len(i)), own[i]] -= own_n
        inner = np.flatnonzero(k == own[i])
        base[inner] -= others[i[inner]]
        base[inner, own[i[inner]]] -= self_[i[inner]]
        starts = np.flatnonzero(np.concatenate([[True], i[1:] != i[:-1]]))
        gain[i[starts]] += np.add.reduceat(weight(base + own_n[:, None]) - weight(base), starts)
    rows, here = np.arange(size), np.zeros((size, classes))
    here[rows, own] = 1
    corner = np.diag(table) - here * (after + before + self_[:, None])
    gain += weight(corner + after + before + self_[:, None]) - weight(corner + after) - weight(corner + before) + weight(corner)
    for counts, sums in ((after, table.sum(axis=1)), (before, table.sum(axis=0))):
        added = (counts.sum(axis=1) + self_)[:, None]
        rest = sums - here * added
        gain -= weight(rest + added) - weight(rest)
    if home is not None:
        gain[rows, home] += NAMING
    best = np.argmax(gain[:, :-1], axis=1)
    stay = (own == classes - 1) | (gain[rows, best] <= gain[rows, own] + 1e-9)
    return np.where(stay, own, best)


def numbered_texts(docs: DataFrame, head: Broadcast) -> DataFrame:
    """``ids`` of the tokens of each text, and the hashes of its ``rare`` words, as packed numbers.

    A word of the head has its place there as id; any other has the size of the
    head plus the number of its ending. Texts follow one another: each begins
    after the end token of another.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                hashes, endings, offsets = tokens(part["text"])
                at = look_up(head.value, hashes)
                far = at < 0
                ids = np.where(far, len(head.value) + endings, at).astype(np.int32)
                cuts = np.concatenate([[0], np.cumsum(far)])[offsets]
                yield pa.RecordBatch.from_arrays([packed(ids, offsets), packed(hashes[far], cuts)], ["ids", "rare"])

    return docs.select("text").mapInArrow(encode, "ids binary, rare binary")


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each run of ``values`` between two ``offsets``."""
    cuts = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers of all rows of a packed column."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, kind)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind)


@dataclass
class Numbering:
    """The classes of ids, the id of the end token and the size of the head."""

    classes: np.ndarray
    end: int
    size: int

    def before(self, ids: np.ndarray) -> np.ndarray:
        return np.concatenate([[self.end], ids[:-1]])


def class_pairs(texts: DataFrame, numbering: Numbering) -> np.ndarray:
    """How often a word of one class stands before one of another."""
    side = int(numbering.classes.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(side * side, np.int64)
        for batch in batches:
            ids = unpacked(batch["ids"], np.int32)
            if len(ids):
                own = numbering.classes[ids].astype(np.int32)
                last = np.concatenate([[numbering.classes[numbering.end]], own[:-1]])
                table += np.bincount(last * side + own, minlength=side * side)
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[used])], ["pair", "n"])

    found = texts.select("ids").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(side * side)
    table[found["pair"].to_numpy(np.int64)] = found["n"]
    return table.reshape(side, side)


def moved_words(texts: DataFrame, numbering: Numbering, home: np.ndarray, table: np.ndarray, low: int, high: int) -> np.ndarray:
    """The classes of all ids after the head's words from ``low`` to ``high`` moved to their best ones."""
    width = WORDS_AT_ONCE * SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-(high - low) // WORDS_AT_ONCE) * width, np.int32)
        for batch in batches:
            ids = unpacked(batch["ids"], np.int32)
            if not len(ids):
                continue
            own, before = numbering.classes[ids], numbering.before(ids)
            last = np.concatenate([[numbering.classes[numbering.end]], own[:-1]])
            same = ids == before
            for word, other, first in ((before, own, 0), (ids, last, BEFORE)):
                at = np.flatnonzero((word >= low) & (word < high) & ~same)
                np.add.at(counts, (word[at] - low) * SLOTS + first + other[at], np.int32(1))
            at = ids[same & (ids >= low) & (ids < high)]
            np.add.at(counts, (at - low) * SLOTS + SAME, np.int32(1))
        used = np.flatnonzero(counts)
        block = used // width
        cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1)) if len(used) else np.zeros(1, np.int64)
        columns = [pa.array(block[cuts[:-1]]), packed((used % width).astype(np.int32), cuts), packed(counts[used], cuts)]
        yield pa.RecordBatch.from_arrays(columns, ["block", "slots", "n"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, present = np.zeros(width, np.int64), None

        def best() -> pa.RecordBatch:
            start = low + present * WORDS_AT_ONCE
            ids = np.arange(start, min(start + WORDS_AT_ONCE, high))
            word, slot = np.nonzero(held.reshape(-1, SLOTS))
            found = best_classes(table, numbering.classes[ids].astype(np.int64), word, slot, held[word * SLOTS + slot], home[ids])
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], ["id", "class"])

        for batch in batches:
            for block, slots, n in zip(batch["block"].to_pylist(), batch["slots"], batch["n"]):
                if present is not None and block != present:
                    yield best()
                    held[:] = 0
                present = block
                held[np.frombuffer(slots.as_buffer(), np.int32)] += np.frombuffer(n.as_buffer(), np.int32)
        if present is not None:
            yield best()

    counted = texts.select("ids").mapInArrow(count, "block long, slots binary, n binary")
    found = counted.repartition("block").sortWithinPartitions("block").mapInArrow(place, "id long, class long").toPandas()
    classes = numbering.classes.copy()
    classes[found["id"].to_numpy(np.int64)] = found["class"]
    return classes


def exchange_words(texts: DataFrame, numbering: Numbering, n_tokens: int) -> tuple[Numbering, np.ndarray]:
    """Better classes for the words of the head, and the table of class pairs."""
    table, home = class_pairs(texts, numbering), numbering.classes
    value = lambda classes, table: likelihood(table) + NAMING * np.count_nonzero(classes == home)
    cuts = np.linspace(0, numbering.size, PARTS + 1).astype(int)
    gain = np.inf
    while gain > LEAST_GAIN * n_tokens:
        start = value(numbering.classes, table)
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            moved = Numbering(moved_words(texts, numbering, home, table, low, high), numbering.end, numbering.size)
            after = class_pairs(texts, moved)
            if value(moved.classes, after) > value(numbering.classes, table):
                numbering, table = moved, after
        gain = value(numbering.classes, table) - start
    return numbering, table


def rare_neighbours(texts: DataFrame, numbering: Numbering) -> DataFrame:
    """Two rows for each rare ``word`` in the texts: the ``slot`` of the next word and of the one before.

    ``own`` is the word's present class, ``other`` the neighbour if it is rare too.
    A word beside itself has one row for the pair.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = unpacked(batch["ids"], np.int32)
            far = np.flatnonzero(ids >= numbering.size)
            hashes = np.zeros(len(ids) + 1, np.int64)
            hashes[far] = unpacked(batch["rare"], np.int64)
            # The last token of a text is its end, so a rare word always has a next one; index -1 is no rare word.
            word, next_, last = hashes[far], hashes[far + 1], hashes[far - 1]
            own = numbering.classes[ids[far]].astype(np.int32)
            after = np.where(next_ == word, SAME, numbering.classes[ids[far + 1]].astype(np.int32))
            before = BEFORE + numbering.classes[numbering.before(ids)[far]].astype(np.int32)
            alone = last != word
            other, rare = np.concatenate([next_, last[alone]]), np.concatenate([ids[far + 1], numbering.before(ids)[far][alone]]) >= numbering.size
            columns = [np.concatenate([word, word[alone]]), np.concatenate([own, own[alone]]), np.concatenate([after, before[alone]]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(other, mask=~rare)], ["word", "own", "slot", "other"])

    return texts.mapInArrow(find, "word long, own int, slot int, other long")


def placed_rare_words(neighbours: DataFrame, table: np.ndarray) -> DataFrame:
    """Each rare ``word`` with its best ``class``, given the present classes of all others."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in whole_groups(batches, ["word"]):
            words, own = (rows[c].to_numpy()[starts[:-1]] for c in ("word", "own"))
            number = np.repeat(np.arange(len(words)), np.diff(starts))
            keys, n = np.unique(number * SLOTS + rows["slot"].to_numpy(), return_counts=True)
            for first in range(0, len(words), WORDS_AT_ONCE):
                a, b = np.searchsorted(keys, [first * SLOTS, (first + WORDS_AT_ONCE) * SLOTS])
                part = slice(first, first + WORDS_AT_ONCE)
                present = own[part].astype(np.int64)
                found = best_classes(table, present, keys[a:b] // SLOTS - first, keys[a:b] % SLOTS, n[a:b], present)
                yield pa.RecordBatch.from_arrays([pa.array(words[part]), pa.array(found.astype(np.int32))], ["word", "class"])

    rows = neighbours.select("word", "own", "slot").repartition("word").sortWithinPartitions("word")
    return rows.mapInArrow(place, "word long, class int")


def rare_class_pairs(neighbours: DataFrame, classes: DataFrame) -> np.ndarray:
    """How often classes follow one another where one word of the two, or both, are rare."""
    found = neighbours.join(classes, "word")
    near = found.where("other is null").groupBy("class", "slot").count()
    # A pair of rare words is counted from its first word.
    both = found.where((F.col("slot") < BEFORE) | (F.col("slot") == SAME)).where("other is not null")
    both = both.drop("slot").join(classes.select(F.col("word").alias("other"), F.col("class").alias("slot")), "other")
    rows = near.unionByName(both.groupBy("class", "slot").count()).toPandas()
    own, slot, n = (rows[c].to_numpy(np.int64) for c in ("class", "slot", "count"))
    table = np.zeros((CLASSES, CLASSES))
    first = slot >= BEFORE
    np.add.at(table, (np.where(first, slot - BEFORE, own), np.where(first, own, slot)), n)
    return table


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and count ``n`` of every token of ``docs`` (``text``)."""

    def total(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        hashes, endings, n = map(np.concatenate, zip(*held))
        words, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        return words, endings[first], np.bincount(number, n, len(words)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for part in blocks(batch, "text"):
                hashes, endings, _ = tokens(part["text"])
                held.append(total([(hashes, endings.astype(np.int32), np.ones(len(hashes), np.int64))]))
                if sum(len(h[0]) for h in held) >= TOKENS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, total(held))], ["word", "ending", "n"])
                    held = []
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, total(held))], ["word", "ending", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def commonest_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At most ``HEAD`` words, the end token and the commonest, in order of their hashes; their counts and endings.

    The least count is read from a histogram, so that no task and no driver sorts all words.
    """
    level = F.floor(F.log2("n") * 16).cast("int")
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).toPandas()
    fitting = sizes["level"][sizes["count"].cumsum() < HEAD]
    least = int(fitting.min()) if len(fitting) else 1 << 30
    head = counts.where((level >= least) | (F.col("word") == int(END))).toPandas().sort_values("word")
    return tuple(head[c].to_numpy(np.int64) for c in ("word", "n", "ending"))


def first_classes(texts: DataFrame, counts: DataFrame, common: np.ndarray, endings: np.ndarray, end: int) -> Numbering:
    """Classes to start from: ``common`` are the ids of the commonest words, ``endings`` those of all of the head."""
    size = len(endings)
    rest = counts.groupBy("ending").agg(F.sum("n").alias("n")).where(F.col("ending") != END_ENDING)
    usual = rest.orderBy(F.desc("n"), "ending").limit(ENDINGS).toPandas()["ending"].to_numpy(np.int64)
    unit_of_ending = np.full(END_ENDING + 1, UNITS - 2)
    unit_of_ending[usual] = COMMON_WORDS + np.arange(len(usual))
    unit_of_ending[END_ENDING] = UNITS - 1
    units = np.concatenate([unit_of_ending[endings], unit_of_ending])
    units[common] = np.arange(len(common))
    bigrams = np.zeros((UNITS, UNITS))
    found = class_pairs(texts, Numbering(units, end, size))
    bigrams[: len(found), : len(found)] = found
    return Numbering(exchange_clusters(bigrams, CLASSES, fixed=(UNITS - 1,))[units].astype(np.int8), end, size)


def fit_class_model(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of the texts ``docs`` (``text``) and the table of all words with their counts and classes."""
    spark = docs.sparkSession
    counts = stored(word_counts(docs), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, n, endings = commonest_words(counts)
    sent = spark.sparkContext.broadcast(words)
    texts = stored(numbered_texts(docs, sent), "numbered-texts")
    end = int(np.searchsorted(words, END))
    common = np.lexsort((words, -n))
    common = common[common != end][:COMMON_WORDS]
    numbering = first_classes(texts, counts, common, endings, end)
    numbering, table = exchange_words(texts, numbering, total)

    neighbours = stored(rare_neighbours(texts, numbering), "rare-neighbours")
    rare = stored(placed_rare_words(neighbours, table), "rare-classes")
    inner = numbering.classes.copy()
    inner[numbering.size :] = CLASSES
    table = class_pairs(texts, Numbering(inner, end, numbering.size))[:CLASSES, :CLASSES] + rare_class_pairs(neighbours, rare)
    head_class = numbering.classes[: numbering.size]

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = look_up(sent.value, batch["word"].to_numpy())
            own = np.append(head_class, 0)[at].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, mask=at < 0)], [*batch.schema.names, "near"])

    counts = counts.mapInArrow(known, "word long, ending int, n long, near int")
    joined = counts.where("near is null").drop("near").join(rare, "word")
    counts = stored(counts.where("near is not null").withColumnRenamed("near", "class").unionByName(joined), "word-classes")

    sizes = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
    class_size = np.full(CLASSES, PSEUDO)
    class_size[sizes["class"].to_numpy(np.int64)] += sizes["n"] + PSEUDO * sizes["types"]
    endings = counts.where(F.col("word") != int(END)).groupBy("ending", "class").count()
    endings = endings.groupBy("ending").agg(F.max_by("class", F.struct("count", "class")).alias("class")).toPandas()
    class_of_ending = np.full(END_ENDING + 1, int(np.argmax(class_size[:-1])))
    class_of_ending[endings["ending"].to_numpy(np.int64)] = endings["class"]
    class_of_ending[END_ENDING] = CLASSES - 1
    table = table + 0.1
    model = ClassModel(
        words, n, head_class, class_of_ending,
        np.log10(table / table.sum(axis=1, keepdims=True)), np.log10(class_size), int(total), int(distinct),
    )
    return model, counts


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """Adds ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to ``docs`` and drops the text.

    ``base_score`` is the log10 probability by smoothed word counts alone. Null
    texts count as empty: they hold one token, the end.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    added_names = {"n_tokens", "n_known", "train_tokens", "base_score", "score"}
    carried = F.struct(*[c for c in docs.columns if c not in {"text", *added_names}])
    docs, others = docs.select(carried.alias("own"), "text"), ["own"]
    floor = float(np.log10(model.total + model.distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number = sent.value, TaskContext.get().partitionId() << 40
        # One entry more, for words at -1, keeps an empty head usable.
        head_count, head_class = np.append(model.head_count, 0), np.append(model.head_class, 0)
        for batch in batches:
            for part in blocks(batch, "text"):
                hashes, endings, offsets = tokens(part["text"])
                at = look_up(model.head, hashes)
                here = at >= 0
                count = np.where(here, head_count[at], 0)
                own = np.where(here, head_class[at], model.class_of_ending[endings])
                before = np.concatenate([[CLASSES - 1], own[:-1]])
                near = here & np.concatenate([[True], here[:-1]])
                sums = lambda values: np.add.reduceat(values, offsets[:-1])
                score = np.where(near, model.transition[before, own], 0)
                score += np.where(here, np.log10(count + PSEUDO) - model.class_size[own], 0)
                base = np.where(here, np.log10(count + 1), 0)
                # Steps from or to a word outside the head wait for its class. Words of the head
                # get keys of their own there, so that no common word gathers rows in the join.
                far = np.flatnonzero(~near)
                keys = np.where(here, mix(np.arange(len(hashes)).astype(np.uint64) + np.uint64(number)).view(np.int64), hashes)
                keys_before = np.concatenate([[0], keys[:-1]])
                cuts = pa.array(np.searchsorted(far, offsets).astype(np.int32))
                steps = [keys_before[far], before[far].astype(np.int32), keys[far], own[far].astype(np.int32), ~here[far]]
                steps = pa.StructArray.from_arrays([pa.array(c) for c in steps], ["a", "class_a", "b", "class_b", "rare"])
                columns = [
                    *(part[c] for c in others),
                    pa.array(number + np.arange(part.num_rows)),
                    pa.array(np.diff(offsets)),
                    pa.array(sums((count > 0).astype(np.int64))),
                    pa.array(sums(base)),
                    pa.array(sums(score)),
                    pa.ListArray.from_arrays(cuts, steps),
                ]
                number += part.num_rows
                yield pa.RecordBatch.from_arrays(columns, [*others, "row", "n_tokens", "known", "base", "model", "steps"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*others).schema)
    added = "row long, n_tokens long, known long, base double, model double, steps array<struct<a:long,class_a:int,b:long,class_b:int,rare:boolean>>"
    part = stored(docs.select(*others, "text").mapInArrow(score, kinds + added), "text-scores")
    steps = part.select("row", F.explode("steps").alias("step")).select("row", "step.*")
    steps = steps.join(counts.select(F.col("word").alias("a"), F.col("class").alias("found_a")), "a", "left")
    steps = steps.join(counts.select(F.col("word").alias("b"), F.col("class").alias("found_b"), "n"), "b", "left")
    # The joined class holds for words outside the head only; unseen ones keep that of their ending.
    pair = F.coalesce("found_a", "class_a") * CLASSES + F.coalesce("found_b", "class_b")
    chances = [(k, float(t), float(model.class_size[k % CLASSES])) for k, t in enumerate(model.transition.ravel())]
    chances = docs.sparkSession.createDataFrame(chances, "pair int, chance double, size double")
    steps = steps.withColumn("pair", pair).join(F.broadcast(chances), "pair")
    n = F.coalesce("n", F.lit(0))
    sums = steps.groupBy("row").agg(
        F.sum((F.col("rare") & F.col("n").isNotNull()).cast("long")).alias("rare_known"),
        F.sum(F.when(F.col("rare"), F.log10(n + 1)).otherwise(0)).alias("rare_base"),
        F.sum(F.col("chance") + F.when(F.col("rare"), F.log10(n + PSEUDO) - F.col("size")).otherwise(0)).alias("rare_model"),
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return part.join(sums, "row", "left").select(
        "own.*",
        "n_tokens",
        (F.col("known") + zero("rare_known")).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + zero("rare_base") - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("model") + zero("rare_model")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by a model of six sevenths of them, the others held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.col("text").cast("string"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    model, counts = fit_class_model(docs.where(~F.col("held_out")))
    return score_texts(docs, model, counts)
