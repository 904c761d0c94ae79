"""Running totals in a table that each micro-batch updates where it has to.

The table is cut into slots of time. A micro-batch adds up its own records, merges
them with the stored totals of the slots they fall into, and writes those slots
anew; all others stay as they are. So the work of a batch follows the batch and
not the history, and no streaming state is needed for the sums.

Batch ``n`` writes to its own folder ``<path>/batch=<n>/slot=<s>`` and always starts
from what the batches before it wrote. A batch that is replayed after a failure
thus gives the same totals again. The newest finished version of each slot is the
current one. Versions that this run has replaced twice are removed, so a reader
of the version before is not cut off.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnlytics.streaming.runner import batch_path, remove_folder, triggered

SLOT = "slot"


def slot_of(time: str, seconds: int) -> Column:
    """The number of the slot of ``seconds`` that a time falls into, counted from the epoch."""
    return F.floor(F.unix_seconds(F.col(time)) / seconds).cast("long").alias(SLOT)


def current_slots(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """For each slot of the table, the newest finished batch (``before`` a given one) that wrote it."""

    def found(pattern: str) -> list[str]:
        place = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{pattern}")
        files = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
        return [str(f.getPath().toString()) for f in files or []]

    finished = {int(re.search(r"batch=(\d+)/_SUCCESS$", p)[1]) for p in found("batch=*/_SUCCESS")}
    newest: dict[int, int] = {}
    for p in found(f"batch=*/{SLOT}=*"):
        batch, slot = map(int, re.search(rf"batch=(\d+)/{SLOT}=(-?\d+)$", p).groups())
        if batch in finished and (before is None or batch < before):
            newest[slot] = max(batch, newest.get(slot, batch))
    return newest


def read_slots(spark: SparkSession, path: str, slots: dict[int, int], schema: str) -> DataFrame:
    """The rows of the given versions of slots, without the slot numbers."""
    paths = [f"{batch_path(path, batch)}/{SLOT}={slot}" for slot, batch in sorted(slots.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != SLOT)


class TotalsTable:
    """Running sums of ``measures`` per ``keys``, and optionally a report made from each slot.

    ``changes`` turns the records of a micro-batch into keys, each once, and measures.
    ``slot`` gives the slot of such a row. ``report`` turns the whole totals of the
    slots that changed into the rows to publish; it must keep the columns that
    ``slot`` reads.
    """

    def __init__(
        self,
        path: str,
        changes: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        measures: Sequence[str],
        slot: Column,
        report: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.totals, self.published = f"{path}/totals", f"{path}/report" if report else f"{path}/totals"
        self.changes, self.keys, self.measures, self.slot, self.report = changes, list(keys), list(measures), slot, report
        self.path = path
        self._written: dict[tuple[str, int], list[int]] = {}

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Adds the records of one micro-batch. Doing so again changes nothing."""
        spark = batch.sparkSession
        changed = batch_path(f"{self.path}/changes", batch_id)
        rows = self.changes(batch).select(*self.keys, *self.measures, self.slot)
        rows.write.mode("overwrite").parquet(changed)
        rows = spark.read.schema(rows.schema).parquet(changed).repartition(SLOT)
        touched = {r[SLOT] for r in rows.select(SLOT).distinct().collect()}
        stored = {s: b for s, b in current_slots(spark, self.totals, before=batch_id).items() if s in touched}
        if stored:
            rows = rows.unionByName(read_slots(spark, self.totals, stored, _schema(rows)).select("*", self.slot)).repartition(SLOT)
            rows = rows.groupBy(SLOT, *self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        self._write(rows, self.totals, batch_id, touched)
        if self.report:
            whole = read_slots(spark, self.totals, dict.fromkeys(touched, batch_id), _schema(rows))
            self._write(self.report(whole).select("*", self.slot).repartition(SLOT), self.published, batch_id, touched)
        remove_folder(spark, changed)

    def _write(self, rows: DataFrame, path: str, batch_id: int, touched: set[int]) -> None:
        rows.write.mode("overwrite").partitionBy(SLOT).parquet(batch_path(path, batch_id))
        for slot in touched:
            versions = self._written.setdefault((path, slot), [])
            if batch_id not in versions:
                versions.append(batch_id)
            while len(versions) > 2:
                remove_folder(rows.sparkSession, f"{batch_path(path, versions.pop(0))}/{SLOT}={slot}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current totals, or the current report if there is one."""
        slots = current_slots(spark, self.published)
        if not slots:
            return None
        slot, batch = next(iter(slots.items()))
        one = spark.read.parquet(f"{batch_path(self.published, batch)}/{SLOT}={slot}")
        return read_slots(spark, self.published, slots, _schema(one))

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
        """Keeps the table up to date from ``stream``."""
        writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(self.merge)
        return triggered(writer, available_now, interval).start()
