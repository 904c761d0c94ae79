"""Best-fit packing of token sequences into bins of several permitted lengths.

A document longer than the largest length is cut into pieces. Within a task,
pieces are packed by decreasing length, each into the open bin with the least
room that still holds it. If none does, a new bin is opened: of all permitted
lengths that hold the piece, the one whose expected cost per token is least. A long
sequence costs more per token, since attention grows with its square; a short one
may leave room that no waiting piece is small enough to fill. At the end each bin
is downsized to the smallest permitted length that holds its contents.

Tasks pack their own rows, in rounds of ``ROUND`` documents or ``ROUND_BYTES``, so
nothing is shuffled and memory stays bounded; what is lost is at most the room in
the last bins of a round.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.frames import stored
from learnlytics.llm.hashing import blocks
from learnlytics.llm.token_files import END_ID
from learnlytics.llm.tokens import default_tokenizer, encoder_for
from learnlytics.sources.tables import read_table

LENGTHS = (1024, 2048, 4096, 8192)
ROUND = 50_000
ROUND_BYTES = 64 << 20
#: Cost of a sequence besides its tokens, in tokens: what each one adds to a training step.
OVERHEAD = 16
#: Length at which attention between tokens costs as much as all other work on them.
ATTENTION = 24_576
PACKED = "doc_id long, piece long, piece_start long, piece_length long, bin string, bin_length long, bin_offset long"


def cost(length: int) -> float:
    """What training on one sequence of this length costs, in tokens."""
    return OVERHEAD + length + length**2 / ATTENTION


def pack(sizes: np.ndarray, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The bin and the offset for each piece, and the length of each bin."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[tuple[int, int]] = []
    used: list[int] = []
    planned: list[int] = []
    free = 0
    order = np.argsort(-sizes, kind="stable")
    rising = sizes[order[::-1]]
    tokens = np.concatenate([[0], np.cumsum(rising)])

    def expected_cost(length: int, size: int, waiting: int) -> float:
        """Cost per token of a new bin, filled with waiting pieces that fit and that no open bin has room for."""
        small = tokens[min(np.searchsorted(rising, length - size, side="right"), waiting)]
        return cost(length) / (size + min(length - size, max(small - free, 0)))

    for turn, k in enumerate(order.tolist(), 1):
        size = int(sizes[k])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, chosen = room.pop(at)
            free -= left
        else:
            chosen = len(used)
            used.append(0)
            fitting = [n for n in lengths if n >= size]
            planned.append(min(fitting, key=lambda n: expected_cost(n, size, len(sizes) - turn)))
        bins[k], offsets[k] = chosen, used[chosen]
        used[chosen] += size
        left = planned[chosen] - used[chosen]
        if left:
            insort(room, (left, chosen))
            free += left
    return bins, offsets, [lengths[bisect_left(lengths, n)] for n in used]


def pack_documents(lengths_of: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Bins for documents with columns ``doc_id`` and ``n_tokens``, one row for each piece.

    ``piece_start`` and ``piece_length`` say which tokens of the document the
    piece holds, ``bin`` and ``bin_offset`` where it goes, ``bin_length`` is the
    final length of the bin. Documents of no tokens (or null) keep one empty piece
    without a bin. Repeated ids are packed as separate documents. If there is a
    column ``tokens`` with the ids of each document, it is cut alike, and each row
    carries the ids of its piece; ``n_tokens`` is then not needed.
    """
    lengths = tuple(sorted(lengths))
    largest = lengths[-1]
    with_ids = "tokens" in lengths_of.columns

    def packed(turn: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        ids, totals = np.array(table["doc_id"].to_pylist(), object), table["n_tokens"].fill_null(0).to_numpy()
        pieces = np.maximum(-(-totals // largest), 1)
        owner = np.repeat(np.arange(len(ids)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(totals[owner] - piece * largest, largest)
        full = np.flatnonzero(size > 0)
        bins, offsets, final = pack(size[full], lengths)
        task = TaskContext.get().partitionId()
        names = [f"{task}-{turn}-{k}" for k in range(len(final))]
        out = {name: np.full(len(owner), None, object) for name in ("bin", "bin_length", "bin_offset")}
        out["bin"][full] = [names[b] for b in bins]
        out["bin_length"][full] = [final[b] for b in bins]
        out["bin_offset"][full] = offsets.tolist()
        cut = []
        if with_ids:
            ends = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
            cut = [pa.ListArray.from_arrays(ends, table["tokens"].combine_chunks().flatten())]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids[owner], pa.int64()),
                pa.array(piece),
                pa.array(piece * largest),
                pa.array(size),
                pa.array(out["bin"], pa.string()),
                pa.array(out["bin_length"], pa.int64()),
                pa.array(out["bin_offset"], pa.int64()),
                *cut,
            ],
            ["doc_id", "piece", "piece_start", "piece_length", "bin", "bin_length", "bin_offset", *["tokens"][: len(cut)]],
        )

    def rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        turn = 0
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROUND or sum(b.nbytes for b in held) >= ROUND_BYTES:
                yield packed(turn, held)
                held, turn = [], turn + 1
        if held:
            yield packed(turn, held)

    if not with_ids:
        rows = lengths_of.select(F.col("doc_id").cast("long"), F.col("n_tokens").cast("long"))
        return rows.mapInArrow(rounds, PACKED)
    total = F.when(F.col("tokens").isNotNull(), F.size("tokens")).cast("long")
    rows = lengths_of.select(F.col("doc_id").cast("long"), total.alias("n_tokens"), F.col("tokens").cast("array<int>"))
    return rows.mapInArrow(rounds, f"{PACKED}, tokens array<int>")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of documents that were packed with their ``tokens``.

    One row for each bin: ``bin``, ``bin_length``, ``doc_ids`` in the order of their
    pieces, and ``tokens``, which the reader pads up to ``bin_length``.
    """
    pieces = F.array_sort(F.collect_list(F.struct("bin_offset", "doc_id", "tokens")))
    rows = packed.where("bin is not null").groupBy("bin", "bin_length").agg(pieces.alias("pieces"))
    return rows.select("bin", "bin_length", F.col("pieces.doc_id").alias("doc_ids"), F.flatten("pieces.tokens").alias("tokens"))


def tokenized(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", ids: bool = False) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each text, the end id included; a null text has only that.

    With ``ids``, the token ids themselves are in ``tokens``. The rows are stored,
    so packing them never encodes a text again.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        for batch in batches:
            for part in blocks(batch, "text"):
                if not ids:
                    yield pa.RecordBatch.from_arrays([part["id"], pa.array(encoder.counts(part["text"]) + 1)], ["doc_id", "n_tokens"])
                    continue
                found, offsets = encoder.batch(part["text"])
                found = np.insert(found, offsets[1:], END_ID).astype(np.int32)
                offsets = offsets + np.arange(len(offsets))
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.diff(offsets)), tokens], ["doc_id", "n_tokens", "tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return stored(rows.mapInArrow(encode, "doc_id long, n_tokens long" + ", tokens array<int>" * ids), "tokenized")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences by their token counts."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(tokenized(docs, tokenizer or default_tokenizer()))
