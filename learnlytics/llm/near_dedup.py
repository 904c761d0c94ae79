"""Near-duplicate documents: fast similarity sketches, banding, exact links.

1. Every text becomes the set of its distinct five-word shingles and a sketch of
   that set (``sketch.py``). Texts with equal sets form one class.
2. Classes that agree on a band of sketch coordinates meet in a bucket. There the
   whole sketches are compared, and classes that look alike form a family.
3. In each family the full sets are compared: a link holds when the
   intersection is at least ``threshold`` of the union. Documents joined by links
   form a component, and its smallest id is the one to keep.

Large buckets and families are cut into blocks and every pair of blocks is
compared in a task of its own, so no task holds a whole hot group. Only the
links that first join two parts leave a task, never all pairs.

With 30 bands of four coordinates a pair at 0.8 misses every bucket with a
probability of 1.4e-7.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.frames import components, stored, whole_groups
from learnlytics.llm.hashing import U64, blocks, mix, text_bytes
from learnlytics.llm.sketch import SIZE, shingle_sets, sketches
from learnlytics.sources.tables import read_table

ROWS = 4
BANDS = SIZE // ROWS
#: Sketches of a pair that is to be linked agree in at least the threshold less this, but for 2 pairs in a million.
SLACK = 0.19
BUCKET_BLOCK = 1024
FAMILY_BLOCK_BYTES = 4 << 20


def set_keys(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set of hashes, the same for equal sets."""
    sums = np.concatenate([[U64(0)], np.cumsum(mix(items + U64(0x51ED270B)), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            data, offsets = text_bytes(part["text"])
            items, bounds = shingle_sets(data, offsets)
            rows = mix(sketches(items, bounds)).astype(np.uint16)
            sketch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * SIZE), len(rows), [None, pa.py_buffer(rows)])
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"],
                    part["text_hash"],
                    pa.array(np.diff(offsets)),
                    pa.array(np.diff(bounds)),
                    pa.array(set_keys(items, bounds)),
                    sketch.cast(pa.binary()),
                ],
                ["id", "text_hash", "n_bytes", "n_shingles", "node", "sketch"],
            )


class Parts:
    """Disjoint sets of the rows of one group."""

    def __init__(self, size: int) -> None:
        self.label = np.arange(size)

    def join(self, a: int, b: int) -> None:
        x, y = self.label[a], self.label[b]
        if x != y:
            self.label[self.label == y] = x


def joining_links(
    sketch: np.ndarray, block: np.ndarray, least: float, confirmed: Callable[[int, int], bool] | None
) -> Iterator[tuple[int, int]]:
    """Links that join the rows of a group into parts, likeliest first for each row.

    ``block`` tells two blocks apart; if there are two, only pairs across them
    count, as pairs within one are another task's work.
    """
    parts, size = Parts(len(sketch)), len(sketch)
    across = block[0] != block[-1] or (block != block[0]).any()
    for i in range(size):
        if across and block[i] != block[0]:
            continue
        others = np.flatnonzero(block != block[i]) if across else np.arange(i + 1, size)
        others = others[parts.label[others] != parts.label[i]]
        alike = (sketch[others] == sketch[i]).mean(axis=1)
        near = alike >= least
        for j in others[near][np.argsort(-alike[near], kind="stable")].tolist():
            if parts.label[i] != parts.label[j] and (confirmed is None or confirmed(i, j)):
                parts.join(i, j)
                yield i, j


def paired_blocks(df: DataFrame, group: str, count: str) -> DataFrame:
    """Deals the rows of each ``group`` into ``count`` blocks and repeats each row for every pair with its block."""
    mine = F.pmod(F.xxhash64("node", F.lit(7)), F.col(count)).cast("long")
    return (
        df.withColumn("block", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other", count)
        .repartition(group, "low", "high")
        .sortWithinPartitions(group, "low", "high", "block")
    )


def edge_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` (xxhash64) for each row of ``docs``.

    Words are lower-cased in A-Z and split at ASCII white space. Texts without
    words, null ones included, are linked with nothing. Rows that repeat an id
    are judged by their own texts. A row without an id is never linked and is
    kept. Other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    share = round(100 * threshold)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = "id long, text_hash long, n_bytes long, n_shingles long, node long, sketch binary"
    rows = stored(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(sketch_batches, columns), "sketches")
    classes = (
        rows.where("n_shingles > 0 and id is not null")
        .groupBy("node")
        .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.max("n_bytes").alias("n_bytes"))
    )
    classes = stored(classes, "classes")

    band = [F.xxhash64(F.lit(k), F.substring("sketch", 2 * ROWS * k + 1, 2 * ROWS)) for k in range(BANDS)]
    entries = classes.select("node", F.explode(F.array(*band)).alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = entries.join(shared, "bucket").select(
        "bucket", "node", F.ceil(F.col("members") / BUCKET_BLOCK).cast("long").alias("count")
    )
    members = members.join(classes.select("node", "sketch"), "node")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["bucket", "low", "high"]):
            node, block = table["node"].to_numpy(), table["block"].to_numpy()
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, SIZE)
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a > 1:
                    links = joining_links(sketch[a:b], block[a:b], threshold - SLACK, None)
                    found += [(node[a + i], node[a + j]) for i, j in links]
            yield edge_batch(found)

    families = stored(components(paired_blocks(members, "bucket", "count").mapInArrow(alike, "a long, b long")), "families")

    sized = families.join(classes.select("node", "id", "n_bytes"), "node")
    count = sized.groupBy("root").agg(F.ceil(F.sum("n_bytes") / FAMILY_BLOCK_BYTES).cast("long").alias("count"))
    texts = sized.join(count, "root").join(docs, "id").select("root", "node", "count", "text")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["root", "low", "high"]):
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                group = table.slice(a, b - a)
                parts = [shingle_sets(*text_bytes(part["text"])) for part in blocks(group, "text")]
                items = np.concatenate([own for own, _ in parts])
                cuts = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(ends) for _, ends in parts]))])
                node = group["node"].to_numpy()
                own = np.flatnonzero(set_keys(items, cuts) == node)  # an id may also stand at another text
                sets = [items[cuts[k] : cuts[k + 1]] for k in own.tolist()]
                if len(own) < 2:
                    continue

                def confirmed(i: int, j: int) -> bool:
                    small, large = sorted((sets[i], sets[j]), key=len)
                    if 100 * len(small) < share * len(large):
                        return False
                    at = np.searchsorted(large, small)
                    both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
                    return 100 * both >= share * (len(small) + len(large) - both)

                sketch = mix(sketches(items, cuts)[own]).astype(np.uint16)
                links = joining_links(sketch, group["block"].to_numpy()[own], threshold - SLACK, confirmed)
                found += [(node[own[i]], node[own[j]]) for i, j in links]
            yield edge_batch(found)

    joined = components(paired_blocks(texts, "root", "count").mapInArrow(linked, "a long, b long"))
    joined = joined.join(classes.select("node", "id"), "node")
    smallest = joined.groupBy("root").agg(F.min("id").alias("component"))
    linked_nodes = joined.join(smallest, "root").select("node", "component")

    # Rows with words take the least id of their class or component, other rows stand alone.
    found = classes.select("node", F.col("id").alias("least")).join(linked_nodes, "node", "left")
    found = found.select("node", F.coalesce("component", "least").alias("component_id"))
    alone = F.col("n_shingles") == 0
    return (
        rows.join(found, "node", "left")
        .withColumn("component_id", F.when(alone | F.col("id").isNull(), F.col("id")).otherwise(F.col("component_id")))
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
            "text_hash",
        )
    )


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, linked from 0.85, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents"), threshold=0.85)
