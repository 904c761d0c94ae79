"""How many groups each two items have in common, as matrix products over blocks of items.

Items (say, courses) are numbered and cut into blocks. The members of a group (say,
the courses of a user) meet once for each pair of blocks they fall into, so a
group with very many items is dealt over many tasks. A task multiplies the 0/1
matrices of its groups and keeps one matrix of counts; pairs of single groups are
never written out, and only counts leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.operators.ranking import global_position

ITEMS_PER_BLOCK = 512


def _counts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Counts of common groups from rows sorted by pair of blocks and group."""
    pair, total = None, None

    def result() -> pa.RecordBatch:
        a, b = np.nonzero(total)
        columns = [pair[0] * width + a, pair[1] * width + b, total[a, b].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "shared"])

    held = np.zeros((4, 0), np.int64)
    for last, batch in _with_end(batches):
        if batch is not None:
            rows = np.stack([batch[c].to_numpy() for c in ("low", "high", "group", "item")])
            held = np.concatenate([held, rows], axis=1)
        if not held.shape[1]:
            continue
        new = (held[:3, 1:] != held[:3, :-1]).any(axis=0)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        whole = held.shape[1] if last else starts[-1]  # the next batch may go on with the last group
        rows, held = held[:, :whole], held[:, whole:]
        cuts = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        for part in np.split(rows, cuts, axis=1):
            if not part.shape[1]:
                continue
            low, high = part[0, 0], part[1, 0]
            if pair != (low, high):
                if pair is not None:
                    yield result()
                pair, total = (low, high), np.zeros((width, width))
            groups = np.concatenate([[0], np.cumsum(part[2, 1:] != part[2, :-1])])
            one, two = np.zeros((2, groups[-1] + 1, width), np.float32)
            for matrix, block in ((one, low), (two, high)):
                inside = part[3] // width == block
                matrix[groups[inside], part[3][inside] % width] = 1
            total += one.T @ two
    if pair is not None:
        yield result()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    for batch in batches:
        yield False, batch
    yield True, None


def shared_groups(members: DataFrame, group: str, item: str, width: int = ITEMS_PER_BLOCK) -> DataFrame:
    """``a``, ``b`` and ``shared``: the groups that hold both items, for every two items with any; also ``a`` = ``b``.

    ``members`` has one row for each distinct pair of ``group`` and ``item``, without nulls.
    """
    items = global_position(members.select(F.col(item).alias("name")).distinct(), [F.col("name")], "place")
    items = items.select("name", (F.col("place") - 1).cast("long").alias("item")).checkpoint()
    blocks = -(-items.count() // width)
    block = F.floor(F.col("item") / width).cast("long")
    rows = (
        members.select(F.xxhash64(group).alias("group"), F.col(item).alias("name"))
        .join(items, "name")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks - 1, 0)).cast("long"))))
        .select(F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"), "group", "item")
    )
    rows = rows.repartition("group", "low", "high").sortWithinPartitions("low", "high", "group")
    counts = rows.mapInArrow(lambda batches: _counts(batches, width), "a long, b long, shared long")
    counts = counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    across = counts.where(F.floor(F.col("a") / width) != F.floor(F.col("b") / width))
    both = counts.unionByName(across.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    for side in ("a", "b"):
        both = both.join(items.select(F.col("item").alias(side), F.col("name").alias(f"{side}_name")), side)
    return both.select(F.col("a_name").alias("a"), F.col("b_name").alias("b"), "shared")
