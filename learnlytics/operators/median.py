"""Exact medians of groups of any size.

A quantile sketch first brackets the middle of each group between two values that
lie close around it. Then every row is counted, but only the values between those
two are kept apart. So a task sees the counts of a thin slice of distinct values
and never a whole group. A group whose middle should lie outside its bracket is
counted again without one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.sources.workspace import written

ACCURACY = 10_000


def _middle(rows: DataFrame, bounds: DataFrame, group: Sequence[str]) -> DataFrame:
    """The mean of the middle one or two values of each group, null if they lie outside its bounds."""
    keys = [f"__{g}" for g in group]
    bounds = bounds.withColumnsRenamed(dict(zip(group, keys)))
    same = F.lit(True)
    for g, k in zip(group, keys):
        same = same & F.col(g).eqNullSafe(F.col(k))
    value = F.col("__value")
    inside = F.when(value >= F.col("low"), value)
    counts = (
        rows.join(bounds, same)
        .where(value <= F.col("high"))
        .groupBy(*keys, "n", inside.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    upto = F.sum("rows").over(Window.partitionBy(*keys).orderBy(F.col("value").asc_nulls_first()))
    counts = counts.withColumn("upto", upto)

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("upto") > F.expr(rank)) & (F.col("upto") - F.col("rows") <= F.expr(rank)), F.col("value")))

    found = counts.groupBy(*keys).agg(((at("(n - 1) div 2") + at("n div 2")) / 2).alias("median"))
    return found.withColumnsRenamed(dict(zip(keys, group)))


def exact_median(df: DataFrame, group: Sequence[str], value: str, accuracy: int = ACCURACY) -> DataFrame:
    """``group`` and ``median``: the middle value of each group, or the mean of the two middle ones.

    Null values do not count; a group without others is left out.
    """
    rows = df.select(*group, F.col(value).cast("double").alias("__value")).where("__value is not null")
    margin = 2 / accuracy
    around = F.percentile_approx("__value", [0.5 - margin, 0.5 + margin], accuracy)
    bounds = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), around.alias("q"), F.min("__value").alias("least"), F.max("__value").alias("most"))
    bounds = written(bounds.select(*group, "n", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"), "least", "most"), "median-bounds")
    found = written(_middle(rows, bounds.drop("least", "most"), group), "medians")
    missed = found.where("median is null").drop("median")
    if missed.isEmpty():
        return found
    same = [F.col(f"b.{g}").eqNullSafe(F.col(f"m.{g}")) for g in group]
    whole = bounds.alias("b").join(missed.alias("m"), same, "left_semi").select(*group, "n", F.col("least").alias("low"), F.col("most").alias("high"))
    return found.where("median is not null").unionByName(_middle(rows, whole, group))
