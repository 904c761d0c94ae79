"""Document fingerprints by order MinHash.

A text is the set of its character k-mers, each numbered by how often it came
before. For each of ``DRAWS`` orders the ``PICKED`` least numbered k-mers are
taken, put back into text order and hashed together. Two texts agree in a
component only if they share those k-mers in the same order, so the share of
equal components follows edit distance, not just common content. A text
shorter than a k-mer is one k-mer; an empty text has a fingerprint of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.hashing import U64, PrefixHash, mix
from learnlytics.sources.tables import read_table

KMER = 10
PICKED = 2
DRAWS = 32
DRAW_KEYS = np.random.Generator(np.random.PCG64(7_919)).integers(0, 2**63, DRAWS, dtype=np.uint64) * U64(2) + U64(1)


def numbered_kmers(text: str, k: int = KMER) -> np.ndarray:
    """A hash for each k-mer and its occurrence number, in text order."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes = PrefixHash(mix(codes + U64(1))).every(min(k, len(codes)))
    # Sort the high bits with the place below them: equal k-mers then stand together in text order.
    bits = U64(max(1, len(hashes).bit_length()))
    order = ((hashes >> bits) << bits) | np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    place = (order & ((U64(1) << bits) - U64(1))).astype(np.int64)
    new = np.ones(len(order), bool)
    new[1:] = (order[1:] >> bits) != (order[:-1] >> bits)
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    number = np.empty(len(order), np.uint64)
    number[place] = np.arange(len(order)) - first
    return mix(hashes + number * U64(0xC2B2AE3D27D4EB4F))


def fingerprint(text: str) -> np.ndarray:
    """``DRAWS`` 32-bit components."""
    if not text:
        return np.zeros(DRAWS, np.uint32)
    items = numbered_kmers(text)
    picked = min(PICKED, len(items))
    out = np.empty((DRAWS, picked), np.uint64)
    limit = U64(min(2**64 - 1, 24 * PICKED * 2**64 // len(items)))
    for draw, key in enumerate(DRAW_KEYS):
        rank = items * key  # the items are mixed already, so an odd factor is a new order
        low = np.flatnonzero(rank <= limit)
        if len(low) < picked:
            low = np.arange(len(rank))
        chosen = low[np.argsort(rank[low], kind="stable")[:picked]]
        chosen.sort()
        out[draw] = items[chosen]
    weights = np.arange(1, picked + 1, dtype=np.uint64) * U64(0x9E3779B97F4A7C15) | U64(1)
    return (mix((out * weights).sum(axis=1, dtype=np.uint64)) >> U64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal components, from 0 to 1."""
    return float((a == b).mean())


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def with_following(docs: DataFrame, slices: int) -> DataFrame:
    """``docs`` (``id``, ``text``) in slices sorted by id, each with a copy of the row that follows it.

    Slices are ranges of ids. The first row of each is also sent to the slice
    before it (the very first row to the last slice), marked ``extra``. Only one
    id for each slice passes the driver.
    """
    place = F.coalesce(F.col("id").cast("double"), F.lit(float("-inf")))
    docs = docs.withColumn("place", place)
    cuts = sorted(set(docs.where("id is not null").approxQuantile("place", [k / slices for k in range(1, slices)], 0.2 / slices)))
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        docs = Bucketizer(splits=splits, inputCol="place", outputCol="slice").transform(docs)
    else:
        docs = docs.withColumn("slice", F.lit(0.0))
    docs = docs.withColumn("slice", F.col("slice").cast("long"))
    heads = sorted(tuple(r) for r in docs.groupBy("slice").agg(F.min("place")).collect())
    before = [(place, heads[k - 1][0]) for k, (_, place) in enumerate(heads)]
    links = docs.sparkSession.createDataFrame(before, "place double, before long")
    return (
        docs.join(F.broadcast(links), "place", "left")
        .withColumn("in", F.explode(F.array(F.struct("slice", F.lit(False).alias("extra")), F.struct(F.col("before").alias("slice"), F.lit(True).alias("extra")))))
        .select("id", "text", "in.slice", "in.extra")
        .where("slice is not null")
        .repartition("slice")
        .sortWithinPartitions("slice", "extra", "id", "text")
    )


def edit_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of their edited forms, and how alike they are.

    The following document is the next one by id, then text; after the last
    comes the first. Null texts are empty; rows without an id come first. A
    single row follows itself.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        for batch in batches:
            out = []
            for id_, text, slice_, extra in zip(*(batch[c].to_pylist() for c in ("id", "text", "slice", "extra"))):
                same = last is not None and last[2] == slice_
                if extra and not (same and not last[4]):
                    continue
                own = fingerprint(text)
                if same:
                    edited = edited_text(last[1], text)
                    changed = fingerprint(edited)
                    out.append(
                        {
                            "id": last[0],
                            "n_chars": len(last[1]),
                            "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                            "fingerprint": last[3].tobytes().hex(),
                            "edited_fingerprint": changed.tobytes().hex(),
                            "near_edited": likeness(last[3], changed),
                            "near_next": likeness(last[3], own),
                        }
                    )
                last = (id_, text, slice_, own, extra)
            yield pa.RecordBatch.from_pylist(out, schema)

    texts = ("edited_sha256", "fingerprint", "edited_fingerprint")
    schema = pa.schema(
        [("id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in texts), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    columns = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_following(rows, slices).mapInArrow(compare, columns).withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of its edited text and its successor."""
    return edit_fingerprints(read_table(spark, data_dir, "documents"))
