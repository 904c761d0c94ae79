"""Streaming jobs run to a landed table: each returns the published table.

Every job takes a streaming input and a working folder holding the output
table and the query checkpoint. Re-running a job with the same folder resumes
from the checkpoint: processed input is not read again and published results
are not duplicated.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.streaming import logs as stream_logs
from learnlytics.streaming import watch
from learnlytics.streaming.runner import (
    append_to_table,
    batch_path,
    complete_to_table,
    run_until_done,
)
from learnlytics.streaming.totals import TotalsTable


def run_complete(stream: DataFrame, work_dir: str) -> DataFrame:
    """Drain ``stream`` in complete mode under ``work_dir``; return the newest published table.

    When this run published nothing new (its input was already processed),
    the newest batch folder already under ``work_dir/table`` is read instead.
    """
    table, checkpoint = f"{work_dir}/table", f"{work_dir}/checkpoint"
    published: list[int] = []
    run_until_done(complete_to_table(stream, table, checkpoint, published=published))
    spark = stream.sparkSession
    if published:
        return spark.read.parquet(batch_path(table, max(published)))
    try:
        stored = spark.read.parquet(table)
    except AnalysisException:
        # No micro-batch ever ran (empty input): an empty table of the right shape.
        return spark.createDataFrame([], stream.schema)
    newest = stored.agg(F.max("batch")).first()[0]
    return spark.read.parquet(batch_path(table, newest))


def run_append(stream: DataFrame, work_dir: str) -> DataFrame:
    """Drain ``stream`` in append mode into ``work_dir/table``; return that table."""
    table, checkpoint = f"{work_dir}/table", f"{work_dir}/checkpoint"
    run_until_done(append_to_table(stream, table, checkpoint))
    return stream.sparkSession.read.schema(stream.schema).parquet(table)


def ingest_records(records: DataFrame, work_dir: str) -> DataFrame:
    """Land each decoded watch record once: partition, offset, event_time, course_name."""
    return run_append(watch.decode_records(records), work_dir)


def tumbling_watch_time(records: DataFrame, work_dir: str) -> DataFrame:
    """Two-minute tumbling watch time per course, whole table re-published per batch."""
    return run_complete(watch.tumbling_watch_time(watch.decode_records(records)), work_dir)


def watermarked_watch_time(records: DataFrame, work_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Two-minute tumbling watch time, each window emitted once closed; too-late records dropped."""
    stream = watch.watermarked_watch_time(watch.decode_records(records), lateness=lateness)
    return run_append(stream, work_dir)


def run_totals(stream: DataFrame, table: TotalsTable, work_dir: str, empty: str) -> DataFrame:
    """Drain ``stream`` into ``table``; return its current rows (none, of schema ``empty``, if nothing ever came)."""
    run_until_done(table.start(stream, f"{work_dir}/checkpoint"))
    found = table.read(stream.sparkSession)
    return stream.sparkSession.createDataFrame([], empty) if found is None else found


def sliding_watch_time(records: DataFrame, work_dir: str) -> DataFrame:
    """Watch time per course over trailing hours, one window per minute."""
    table = watch.sliding_totals(f"{work_dir}/table")
    return run_totals(watch.decode_records(records), table, work_dir, watch.WINDOW_TOTALS)


def watch_time_leaderboard(records: DataFrame, work_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` courses per trailing-hour window, ranked from the whole totals of each window that changed."""
    table = watch.sliding_totals(f"{work_dir}/table", report=lambda totals: watch.leaderboard(totals, n))
    return run_totals(watch.decode_records(records), table, work_dir, watch.LEADERBOARD)


def daily_watch_time_once(records: DataFrame, work_dir: str) -> DataFrame:
    """Watch time per day and course in which a record that was sent again counts once."""
    table = watch.daily_totals(f"{work_dir}/table")
    found = run_totals(watch.sent_and_first(watch.decode_records(records)), table, work_dir, watch.DAILY_TOTALS)
    return watch.daily_watch_time(found)


def watch_time_by_course(records: DataFrame, work_dir: str) -> DataFrame:
    """Running records and watch time per course from a streaming SQL query."""
    view = f"watch_records_{uuid.uuid4().hex[:12]}"
    stream = watch.watch_time_by_course_sql(watch.decode_records(records), view)
    try:
        return run_complete(stream, work_dir)
    finally:
        records.sparkSession.catalog.dropTempView(view)


def enriched_records(records: DataFrame, titles: DataFrame, work_dir: str) -> DataFrame:
    """Each record with the id of every course whose title it names (null when none)."""
    return run_append(watch.enrich_with_course(watch.decode_records(records), titles), work_dir)


def sliding_level_counts(lines: DataFrame, work_dir: str) -> DataFrame:
    """Log lines per level over two-minute windows sliding every five seconds of arrival time."""
    return run_totals(lines, stream_logs.sliding_totals(f"{work_dir}/table"), work_dir, stream_logs.WINDOW_LINES)
