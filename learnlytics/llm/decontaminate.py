"""Benchmark decontamination with one Aho-Corasick automaton over words.

Test items and documents are normalised alike: A-Z is lower-cased, and words are
runs of digits, letters and non-ASCII characters. Every window of ``WINDOW``
consecutive item words is a pattern; a shorter item is one pattern as a whole.
A document is scanned once, and the words inside any occurrence are hit. Hits
are also mapped to character offsets in the original text.

A state of the automaton looks through its next symbols one by one, and the first
state would have one for nearly every word of the test set. So the words share
``SYMBOLS`` symbols, and an occurrence counts once its words are compared.

Patterns reach the tasks in blocks of ``BLOCK`` windows, so what is broadcast
stays bounded however large the test set is. With more blocks, the documents
pass one automaton after the other, and are stored in between so that no task
holds two.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.frames import stored
from learnlytics.sources.tables import read_table

WINDOW = 10
BLOCK = 200_000
SYMBOLS = 128

NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCANNED = "id long, text string, n_words long, hit array<long>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def pattern_blocks(benchmark: DataFrame, window: int, block: int) -> Iterator[dict[tuple[bytes, ...], set[str]]]:
    """Blocks of windows with the items they come from; rows are streamed, never held as a whole."""
    found: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item, text in benchmark.toLocalIterator():
        own = words(text)
        for k in range(max(len(own) - window + 1, min(len(own), 1))):
            found[tuple(own[k : k + window])].update([] if item is None else [item])
            if len(found) >= block:
                yield dict(found)
                found.clear()
    yield dict(found)


def symbol_automaton(windows: Iterable[tuple[bytes, ...]]) -> tuple[ahocorasick.Automaton, dict[bytes, int]]:
    """An automaton that finds the ends and lengths of windows by their words' symbols, and the symbol of each word."""
    symbols: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for own in windows:
        automaton.add_word(tuple(symbols.setdefault(w, len(symbols) % SYMBOLS + 1) for w in own), len(own))
    automaton.make_automaton()
    return automaton, symbols


def scanner(patterns: Callable[[], dict[tuple[bytes, ...], set[str]]]) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = patterns()
        automaton, symbols = symbol_automaton(windows)
        for batch in batches:
            rows = {name: batch[name].to_pylist() for name in ("text", "hit", "items")}
            n_words, hits, found = [], [], []
            for text, hit, items in zip(rows["text"], rows["hit"], rows["items"]):
                own = words(text)
                covered, items = set(hit), set(items)
                if windows and own:
                    for end, length in automaton.iter(tuple(map(symbols.get, own, repeat(0)))):
                        start = end - length + 1
                        names = windows.get(tuple(own[start : end + 1]))
                        if names is not None:
                            covered.update(range(start, end + 1))
                            items |= names
                n_words.append(len(own))
                hits.append(sorted(covered))
                found.append(sorted(items))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    batch["text"],
                    pa.array(n_words, pa.int64()),
                    pa.array(hits, pa.list_(pa.int64())),
                    pa.array(found, pa.list_(pa.string())),
                ],
                ["id", "text", "n_words", "hit", "items"],
            )

    return scan


def character_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text by the character ranges of its runs of hit words."""
    for batch in batches:
        spans = []
        for text, hit in zip(batch["text"].to_pylist(), batch["hit"].to_pylist()):
            own = []
            if hit:
                at = [m.span() for m in WORD.finditer(text)]
                cuts = np.flatnonzero(np.diff(hit) > 1) + 1
                own = [{"start": at[r[0]][0], "end": at[r[-1]][1]} for r in np.split(np.array(hit), cuts)]
            spans.append(own)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["n_words"], pa.array([len(h) for h in batch["hit"].to_pylist()], pa.int64()), batch["items"], pa.array(spans, kind)],
            ["id", "n_words", "n_hit", "items", "spans"],
        )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block: int = BLOCK,
) -> DataFrame:
    """For each row of ``docs``: ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``items`` are the ids of the items with an occurring window, as strings in
    order; ``spans`` are the hit character ranges of the original text. Null and
    empty texts have no words. An item without an id still hits, but is not
    named. Repeated ids of rows or items are allowed. With an empty test set
    nothing is hit.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string"))
    none = F.array().cast("array<long>"), F.array().cast("array<string>")
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        none[0].alias("hit"),
        none[1].alias("items"),
    )
    scan = None
    for patterns in pattern_blocks(items, window, block):
        if scan is not None:
            rows = stored(rows.mapInArrow(scan, SCANNED), "scanned")
        sent = spark.sparkContext.broadcast(patterns)
        scan = scanner(lambda sent=sent: sent.value)
    out = "id long, n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"
    return rows.mapInArrow(lambda batches: character_spans(scan(batches)), out).withColumnRenamed("id", id_col)


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """Every document with its hit words and a digest of the test items found in it."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
