"""Feature encoding stages shared by the model recipes.

Categories are indexed by frequency (most frequent first, ties by text), then
one-hot encoded with the last category dropped, then assembled with the numeric
columns into one vector. All stages are Spark ML transformers, so encoding runs
on the executors; fitting an indexer costs one distributed count per column
and brings back only the category list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column


def frequency_indexers(
    columns: Sequence[str], handle_invalid: str = "error", suffix: str = "_index"
) -> list[StringIndexer]:
    """One frequency-ordered StringIndexer per column.

    With ``handle_invalid="keep"`` nulls and categories unseen at fitting time
    share one extra, last index, so every row can still be scored.
    """
    return [
        StringIndexer(
            inputCol=c,
            outputCol=f"{c}{suffix}",
            stringOrderType="frequencyDesc",
            handleInvalid=handle_invalid,
        )
        for c in columns
    ]


def one_hot(columns: Sequence[str], suffix: str = "_code") -> OneHotEncoder:
    """One-hot codes with the last category dropped, for indexed columns."""
    return OneHotEncoder(
        inputCols=list(columns),
        outputCols=[f"{c}{suffix}" for c in columns],
        dropLast=True,
        handleInvalid="error",
    )


def assembler(columns: Sequence[str], output: str = "features") -> VectorAssembler:
    """Concatenate numeric and vector columns, in order, into one vector."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def as_array(vector: str) -> Column:
    """A vector column as ``array<double>``, for output tables."""
    return vector_to_array(vector, "float64")
