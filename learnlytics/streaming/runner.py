"""Running a streaming query to a table, once or as a service.

Two delivery shapes:

* append -- new rows only, through the Parquet file sink. Its commit log in
  the checkpoint makes delivery exactly-once across restarts.
* complete -- the whole result table after every micro-batch, through
  ``foreachBatch``. Batch ``n`` is published as its own table
  ``<path>/batch=<n>``; replaying a batch after a failure rewrites only that
  batch's own folder with the same rows, so delivery is idempotent. The newest
  batch folder is the current result. A run removes the results that it
  published itself, but for the newest two; those of earlier runs are left to
  the table's owner.

Sums that are updated in place are in ``totals.py``.

``available_now=True`` processes everything available and stops, which is how
scheduled jobs and tests drive a stream; otherwise the query keeps running on
the given processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def triggered(writer, available_now: bool, interval: str | None):
    """``writer`` set to drain what is available and stop, or to go on at an interval."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def append_to_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's new rows to a Parquet table, exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    return triggered(writer, available_now, interval).start()


KEPT_RESULTS = 2


def complete_to_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    published: list[int] | None = None,
) -> StreamingQuery:
    """Publish the full result after every micro-batch as ``<path>/batch=<id>``.

    Batch ids published by this run are appended to ``published``. Of the
    results that the run has published, the newest ``KEPT_RESULTS`` stay, so a
    reader of the one before the last is not cut off.
    """
    own = [] if published is None else published

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(path, batch_id))
        own.append(batch_id)
        for old in own[:-KEPT_RESULTS][-1:]:
            remove_folder(batch.sparkSession, batch_path(path, old))

    writer = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return triggered(writer, available_now, interval).start()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller wrote itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def batch_path(path: str, batch_id: int) -> str:
    """Folder holding the result published by micro-batch ``batch_id``."""
    return f"{path}/batch={batch_id}"


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to drain its input, then surface any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def console_preview(
    stream: DataFrame,
    mode: str = "complete",
    rows: int = 50,
    truncate: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Print each micro-batch's result on the driver's console, for monitoring by eye.

    Only a preview of ``rows`` rows per batch reaches the driver.
    """
    writer = (
        stream.writeStream.format("console")
        .outputMode(mode)
        .option("numRows", rows)
        .option("truncate", truncate)
    )
    return triggered(writer, False, interval).start()
