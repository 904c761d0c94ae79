"""Helpers for the Spark side of the operators: stored steps, sorted groups, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.sources.workspace import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read from there.

    Later steps then read a table that survives the loss of any executor
    instead of computing ``df`` again.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by integer ``keys``: tables of whole groups, with the bounds of the groups."""
    held: list[pa.RecordBatch] = []
    before: tuple | None = None

    def table() -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(held).combine_chunks()
        new = np.zeros(rows.num_rows - 1, bool)
        for key in keys:
            values = rows[key].to_numpy()
            new |= values[1:] != values[:-1]
        return rows, np.concatenate([[0], np.flatnonzero(new) + 1, [rows.num_rows]])

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        new = np.zeros(batch.num_rows, bool)
        new[0] = before is not None and before != tuple(c[0] for c in columns)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        before = tuple(c[-1] for c in columns)
        cuts = np.flatnonzero(new)
        if len(cuts):
            held.append(batch.slice(0, cuts[-1]))
            if sum(b.num_rows for b in held):
                yield table()
            held = [batch.slice(cuts[-1])]
        else:
            held.append(batch)
    if held:
        yield table()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (``a``, ``b``: long): each ``node`` with its ``root``.

    Every round moves each node to the neighbour that comes first in an order
    drawn anew for the round, and carries the edges along. The graph shrinks by
    a constant share a round, whatever its shape, and ends as single nodes. Only
    nodes that have an edge are returned; the root is one node of the component.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels: DataFrame | None = None
    turn = 0
    while labels is None or not edges.isEmpty():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("node"))
        least = both.groupBy("a").agg(F.min(rank("b")).alias("m"))
        moved = stored(
            least.select(F.col("a").alias("node"), F.least(F.col("m"), rank("a"))["node"].alias("root")), "moves"
        )
        at_a = moved.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        at_b = moved.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        carried = edges.join(at_a, "a").join(at_b, "b").where("to_a <> to_b")
        edges = stored(
            carried.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges"
        )
        if labels is None:
            labels = moved
        else:
            step = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = labels.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return labels


def positioned(df: DataFrame, order: list[Column], purpose: str) -> DataFrame:
    """``df`` written in ``order``, with the place of each row, from 0, in ``position`` (long).

    Only the number of rows of each part of the sorted table is broadcast.
    """
    part, row = "__part", "__row"
    placed = df.orderBy(*order).withColumn(row, F.monotonically_increasing_id())
    placed = stored(placed, purpose).withColumn(part, F.shiftright(row, 33))
    before = F.sum("n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n")).select(part, F.coalesce(before, F.lit(0)).alias("__before"))
    position = F.col("__before") + F.col(row) - F.shiftleft(part, 33)
    return placed.join(F.broadcast(starts), part).withColumn("position", position).drop(part, row, "__before")
