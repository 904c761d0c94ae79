"""File readers and writers: text lines, CSV in three schema regimes, Parquet.

* Declared schema (the default): types are fixed up front; in CSV a value
  that does not fit its type fails the read (``FAILFAST``) rather than turning
  into null.
* Header names, every column a string: for loosely specified CSV, followed by
  explicit casts where the caller needs types.
* Inferred types: opt-in, because inference costs an extra pass over the data.

Many paths or glob patterns are read as one input, which is how a folder of
daily files becomes one table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_many(
    spark: SparkSession, paths: Sequence[str], schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read many paths or globs as one input with a declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (headerless, strict: a malformed value
    fails the job).
    """
    if fmt == "csv":
        return spark.read.schema(schema).csv(list(paths), header=False, mode="FAILFAST")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(*paths)
    return spark.read.schema(schema).format(fmt).load(list(paths))


def read_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per line of the text files, in a column named ``value``."""
    return spark.read.text(list(paths))


def read_csv_header(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """CSV with a header row; every column is read as a string."""
    return spark.read.csv(list(paths), header=True)


def read_csv_inferred(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """CSV with a header row and column types inferred from the data (one extra pass)."""
    return spark.read.csv(list(paths), header=True, inferSchema=True)
