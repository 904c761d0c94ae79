"""Quality gate: split rows into valid and quarantined in one written pass.

Rows are classified by a reason column (null for a valid row) and written once,
partitioned by status, under one folder. The valid table and the quarantine
are the two sides of that folder, so the input is read a single time and the
written table cuts the lineage for whatever runs next. The row counts of both
sides come from the written table's Parquet metadata, not from a second pass
over the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS = "_status"
VALID = "valid"


@dataclass
class GateResult:
    valid: DataFrame
    quarantine: DataFrame
    valid_rows: int
    quarantined_rows: int


def quality_gate(df: DataFrame, reason: str, out_dir: str) -> GateResult:
    """Write ``df`` under ``out_dir`` split by ``reason`` (null means valid).

    ``valid`` has the input columns except ``reason``; ``quarantine`` keeps them
    all, reason included.
    """
    status = F.coalesce(F.col(reason), F.lit(VALID))
    df.withColumn(STATUS, status).write.mode("errorifexists").partitionBy(STATUS).parquet(out_dir)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(STATUS, T.StringType())])
    stored = df.sparkSession.read.schema(schema).parquet(out_dir)
    counts = {r[STATUS]: r["n"] for r in stored.groupBy(STATUS).agg(F.count(F.lit(1)).alias("n")).collect()}
    valid = stored.where(F.col(STATUS) == VALID).drop(STATUS, reason)
    quarantine = stored.where(F.col(STATUS) != VALID).drop(STATUS)
    quarantined = sum(n for s, n in counts.items() if s != VALID)
    return GateResult(valid, quarantine, int(counts.get(VALID, 0)), int(quarantined))
