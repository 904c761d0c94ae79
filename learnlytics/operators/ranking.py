"""Positions in a global order, top-k reports and top-k per group.

``global_position`` numbers every row of an arbitrarily large frame without a
single-partition window: it range-partitions and sorts the frame, materialises
the sorted rows once in the session's reliable checkpoint folder, counts rows
per partition (one small row per partition), turns the counts into offsets and
adds each row's place inside its partition. Only the per-partition counts, a
table bounded by the partition count, are broadcast.

``small_position`` is the plain window form, for inputs whose size is bounded
by a catalogue (courses, levels, months, subjects), never by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.sources.workspace import shared_dir

_PARTITION = "__partition"
_ROW_ID = "__row_id"


def global_position(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    The order must be total (break ties on a key) for positions to be unique.
    """
    shared_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn(_PARTITION, F.spark_partition_id())
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy(_PARTITION).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.select(
        _PARTITION,
        F.coalesce(
            F.sum("__rows").over(
                Window.orderBy(_PARTITION).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    within = F.col(_ROW_ID) - F.shiftleft(F.col(_PARTITION).cast("bigint"), 33)
    return (
        ordered.join(F.broadcast(offsets), _PARTITION)
        .withColumn(name, (F.col("__offset") + within + 1).cast("int"))
        .drop(_PARTITION, _ROW_ID, "__offset")
    )


def small_position(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position over a frame whose size a catalogue bounds."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of a total order, numbered 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition, so no step holds more than that.
    """
    return small_position(df.orderBy(*order).limit(n), order, name)


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered 1..n.

    The filter on ``row_number`` lets Spark insert a group limit before the
    shuffle, so each group moves at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
