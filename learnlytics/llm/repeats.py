"""Long byte strings that occur more than once, found by blockwise suffix sorting.

A place in the corpus stands for the suffix that starts there, and it is repeated
when the first ``LENGTH`` bytes of that suffix also start elsewhere. Sorting all
suffixes would move every byte position, so the work is narrowed in steps:

1. A cover of sample places is ranked first. Each window of ``LENGTH`` bytes names
   the least-hashed string of ``SAMPLE`` bytes inside it, so equal windows name
   equal samples at equal distances. About one place in 56 is a sample. Suffixes
   whose sample has a rank of its own are settled: nothing like them exists.
2. The suffixes that share a sample form a run. Runs with one sample rank are one
   bucket; sorted side by side, runs that agree over their whole reach are settled
   as repeated.
3. What is left lies around the ends of repeated passages. It is cut into runs of
   ``FINE`` suffixes, ranked by the bytes that all of them share and sorted again.
4. The last open suffixes are sorted one by one.

Strings are compared by 64-bit hashes. Rows are sorted in Spark and only
neighbours are compared, so a task holds one batch whatever the size of a bucket.
Copies within a batch are settled before the shuffle, which thins out hot buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.llm.frames import stored
from learnlytics.llm.hashing import BYTE_CODES, U64, PrefixHash, blocks, mix, text_bytes
from learnlytics.sources.tables import read_table

LENGTH = 200
SAMPLE = 64
FINE = 16
#: Text that a task hashes at a time; the hashes take about fifty times as much memory.
BLOCK_BYTES = 1 << 20
RUN = "id long, version long, first int, count int, at int"
RANKED = f"rank long, reach long, sure boolean, {RUN}"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def sample_runs(data: np.ndarray, offsets: np.ndarray, hashes: PrefixHash, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that name the same sample: document, first window, count and place of the sample."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    bits = U64(len(data).bit_length())
    places = np.arange(len(data) - SAMPLE + 1, dtype=np.uint64)
    order = ((hashes.every(SAMPLE) >> bits) << bits) | places
    named = (sliding_least(order, length - SAMPLE + 1) & ((U64(1) << bits) - U64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(named)]
    inside = np.flatnonzero(np.arange(len(named)) + length <= offsets[1:][owner])
    if not len(inside):
        return none, none, none, none
    named, owner = named[inside], owner[inside]
    new = np.flatnonzero(np.concatenate([[True], (named[1:] != named[:-1]) | (owner[1:] != owner[:-1])]))
    return owner[new], inside[new], np.diff(np.append(new, len(inside))), named[new]


def ranked_batch(part: pa.RecordBatch, offsets: np.ndarray, rows: tuple[np.ndarray, ...], rank: np.ndarray, reach: np.ndarray) -> pa.RecordBatch:
    """Rows for the sort. Of rows that agree within the batch one stays in its bucket; the others are spread out."""
    owner, first, count, at = rows
    order = np.argsort(reach, kind="stable")
    same = reach[order][1:] == reach[order][:-1]
    later, sure = np.zeros(len(rank), bool), np.zeros(len(rank), bool)
    later[order[1:][same]] = True
    sure[order[1:][same]] = sure[order[:-1][same]] = True
    spread = mix(first.astype(np.uint64) + (owner.astype(np.uint64) << U64(32)) + rank)
    begin = offsets[:-1][owner]
    columns = {
        "rank": np.where(later, spread, rank).view(np.int64),
        "reach": np.where(later, spread, reach).view(np.int64),
        "sure": sure,
        "id": part["id"].to_numpy()[owner],
        "version": part["version"].to_numpy()[owner],
        "first": (first - begin).astype(np.int32),
        "count": count.astype(np.int32),
        "at": (at - begin).astype(np.int32),
    }
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def sampled(length: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", BLOCK_BYTES):
                data, offsets = text_bytes(part["text"])
                hashes = PrefixHash(BYTE_CODES[data])
                owner, first, count, at = runs = sample_runs(data, offsets, hashes, length)
                rank = hashes.slices(at, at + SAMPLE)
                yield ranked_batch(part, offsets, runs, rank, hashes.slices(first, first + count - 1 + length))

    return rows


def refined(length: int, size: int) -> Callable:
    """Cuts open runs into runs of ``size`` suffixes, aligned at the sample, and ranks them by what they share."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", BLOCK_BYTES):
                data, offsets = text_bytes(part["text"])
                hashes = PrefixHash(BYTE_CODES[data])
                opened = part["runs"].combine_chunks() if isinstance(part["runs"], pa.ChunkedArray) else part["runs"]
                owner = np.repeat(np.arange(part.num_rows), opened.value_lengths().to_numpy())
                flat = opened.flatten()
                first, count, at = (flat.field(n).to_numpy().astype(np.int64) for n in ("first", "count", "at"))
                begin = offsets[:-1][owner]
                first, at = first + begin, at + begin
                # Distances from the window to its sample, in steps of ``size``.
                near, far = (at - (first + count - 1)) // size, (at - first) // size
                pieces = far - near + 1
                row = np.repeat(np.arange(len(first)), pieces)
                step = near[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                high, low = at[row] - step * size, at[row] - step * size - size + 1
                own_first, own_last = np.maximum(first[row], low), np.minimum((first + count - 1)[row], high)
                owner = owner[row]
                # The step is part of both names: runs of two samples can cover the same bytes.
                mark = mix(step.astype(np.uint64) + U64(1)) if size > 1 else U64(0)
                rank = hashes.slices(high, low + length) ^ mark
                start = np.maximum(low, offsets[:-1][owner])
                # So is the distance from the start: two runs of a short text can both reach over all of it.
                mark = mark ^ mix((high - start).astype(np.uint64))
                reach = hashes.slices(start, np.minimum(high + length, offsets[1:][owner])) ^ mark
                yield ranked_batch(part, offsets, (owner, own_first, own_last - own_first + 1, at[row]), rank, reach)

    return rows


def repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by rank and reach: which are settled as repeated, and which are to be opened.

    A run is opened when its bucket has a run of another reach. Settled runs at
    such a border are opened too, as what the others may be copies of.
    """
    waiting: pa.RecordBatch | None = None
    before: tuple[int, int] | None = None

    def judged(batch: pa.RecordBatch, after: tuple[int, int] | None) -> pa.RecordBatch:
        shared = []
        for k, name in enumerate(("rank", "reach")):
            values = batch[name].to_numpy()
            same = np.zeros(len(values) + 1, bool)
            same[1:-1] = values[1:] == values[:-1]
            same[0] = before is not None and before[k] == values[0]
            same[-1] = after is not None and after[k] == values[-1]
            shared.append(same)
        rank, reach = shared
        settled = reach[1:] | reach[:-1] | batch["sure"].to_numpy(zero_copy_only=False)
        unlike = rank & ~reach
        opened = unlike[1:] | unlike[:-1]
        columns = [batch[c] for c in ("id", "version", "first", "count", "at")] + [pa.array(settled), pa.array(opened)]
        names = ["id", "version", "first", "count", "at", "settled", "opened"]
        return pa.RecordBatch.from_arrays(columns, names).filter(pa.array(settled | opened))

    for batch in batches:
        if not batch.num_rows:
            continue
        if waiting is not None:
            yield judged(waiting, (batch["rank"][0].as_py(), batch["reach"][0].as_py()))
            before = waiting["rank"][-1].as_py(), waiting["reach"][-1].as_py()
        waiting = batch
    if waiting is not None:
        yield judged(waiting, None)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id``, ``version`` and the repeated ``runs`` of window starts of each text that has any.

    ``docs`` has ``id``, ``version`` (telling apart texts with one id) and ``text``.
    """

    def sort(rows: DataFrame) -> DataFrame:
        ordered = rows.repartition("rank").sortWithinPartitions("rank", "reach")
        return stored(ordered.mapInArrow(repeated_runs, f"{RUN}, settled boolean, opened boolean"), "repeats")

    def by_text(runs: DataFrame) -> DataFrame:
        return runs.groupBy("id", "version").agg(F.collect_list(F.struct("first", "count", "at")).alias("runs"))

    found = sort(docs.mapInArrow(sampled(length), RANKED))
    settled, texts = found.where("settled"), docs
    for size in (FINE, 1):
        texts = stored(texts.select("id", "version", "text").join(by_text(found.where("opened")), ["id", "version"]), "open-texts")
        found = sort(texts.mapInArrow(refined(length, size), RANKED))
        settled = settled.unionByName(found.where("settled"))
    return by_text(settled)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """``docs`` with the bytes left after removing every string of ``length`` bytes that occurs more than once.

    Adds ``kept`` (binary; with ``as_text`` a string, less the characters that a
    cut splits), ``n_bytes``, ``n_removed`` and ``spans`` (the removed
    byte ranges). Texts are UTF-8 bytes, null ones empty; a match never crosses
    documents. All occurrences are removed, judged on the texts as given. Rows
    that repeat an id, or a whole row, are documents of their own.
    """
    taken = {"kept", "n_bytes", "n_removed", "spans"} & set(docs.columns)
    docs = docs.drop(*taken)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(np.iinfo(np.int64).min)).alias("id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
        F.struct(*docs.columns).alias("row"),
    )
    joined = rows.join(repeated_spans(rows.select("id", "version", "text"), length), ["id", "version"], "left").select("row", "text", "runs")
    added = f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"]):
                raw = text.encode()
                gone = np.zeros(len(raw) + 1, np.int32)
                if runs.is_valid:
                    first, count = (runs.values.field(n).to_numpy() for n in ("first", "count"))
                    np.add.at(gone, first, 1)
                    np.add.at(gone, first + count - 1 + length, -1)
                inside = np.concatenate([[False], np.cumsum(gone[:-1]) > 0, [False]])
                edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).tolist()
                ends = [0, *(e for pair in edges for e in pair), len(raw)]
                pieces = [raw[a:b] for a, b in zip(ends[::2], ends[1::2])]
                kept.append("".join(p.decode(errors="ignore") for p in pieces) if as_text else b"".join(pieces))
                sizes.append(len(raw))
                removed.append(len(raw) - sum(map(len, pieces)))
                spans.append([{"start": a, "end": b} for a, b in edges])
            columns = [batch["row"], pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "kept", "n_bytes", "n_removed", "spans"])

    fields = T.StructType([T.StructField("row", joined.schema["row"].dataType), *T._parse_datatype_string(added).fields])
    return joined.mapInArrow(cut, fields).select("row.*", "kept", "n_bytes", "n_removed", "spans")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as sizes and a digest."""
    found = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
