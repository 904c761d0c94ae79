"""Column profiles and Pearson correlations, each in a single scan.

All statistics of all columns are computed by one aggregate, so the table is
read once however many columns or column pairs are asked for; the one-row
result is then turned into one row per column or pair with ``inline``.

Correlation uses pairwise-complete rows: a row counts for (a, b) only when both
are non-null. It is null, never an error, when either column is constant over
those rows or fewer than two rows remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: column_name, n, mean, stddev, min_value, max_value."""
    stats = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        stats += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min_value"),
                F.col(f"max{i}").alias("max_value"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*stats).select(F.inline(rows))


def _pearson(a: str, b: str) -> Column:
    x = F.col(a).cast("double")
    y = F.col(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xm = F.when(both, x)
    ym = F.when(both, y)
    if a == b:
        sd = F.stddev_samp(xm)
        return F.when(sd > 0, F.lit(1.0))
    found = F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))
    # Rounding can carry a perfect correlation just past 1.
    return F.when(found > 1, F.lit(1.0)).when(found < -1, F.lit(-1.0)).otherwise(found)


def _pairs_frame(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """One agg over all unordered pairs; one output row per ordered pair asked for."""
    unordered = sorted({tuple(sorted(p)) for p in pairs})
    index = {p: i for i, p in enumerate(unordered)}
    stats = df.agg(*[_pearson(a, b).alias(f"c{i}") for (a, b), i in index.items()])
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("col_a"),
                F.lit(b).alias("col_b"),
                F.col(f"c{index[tuple(sorted((a, b)))]}").alias("corr"),
            )
            for a, b in pairs
        ]
    )
    return stats.select(F.inline(rows))


def correlations_with(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of ``target`` with each column: column_name, corr."""
    pairs = [(target, c) for c in columns]
    return _pairs_frame(df, pairs).select(F.col("col_b").alias("column_name"), "corr")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair: col_a, col_b, corr.

    Each unordered pair is computed once, so corr(a, b) equals corr(b, a)
    exactly, and corr(a, a) is exactly 1 for a non-constant column.
    """
    pairs = [(a, b) for a in columns for b in columns]
    return _pairs_frame(df, pairs)
