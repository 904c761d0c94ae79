"""Reproducible random splits keyed on row identity.

``DataFrame.randomSplit`` draws per partition, so the same seed can give other
parts after a repartition or on another cluster. Here each row's draw is a hash
of its identifying columns and the seed: the same row lands in the same part
whatever the partitioning, and the draw does not depend on any other column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def uniform_draw(key: Sequence[str], seed: int) -> Column:
    """A value in [0, 1) that is a fixed function of the key columns and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / _BUCKETS


def split_label(
    df: DataFrame,
    key: Sequence[str],
    test_fraction: float,
    seed: int,
    name: str = "split",
) -> DataFrame:
    """Add ``name`` = ``"test"`` for about ``test_fraction`` of rows, else ``"fit"``."""
    draw = uniform_draw(key, seed)
    return df.withColumn(name, F.when(draw < test_fraction, "test").otherwise("fit"))


def split_frames(
    df: DataFrame, key: Sequence[str], test_fraction: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """(fit, test) parts of ``df``; every row is in exactly one of them."""
    draw = uniform_draw(key, seed)
    return df.where(draw >= test_fraction), df.where(draw < test_fraction)
