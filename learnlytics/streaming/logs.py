"""Level counts over sliding windows of arrival time, on a stream of log lines.

Lines are cleaned as in the batch log reports (edges stripped, blank and header
lines skipped, level before the first comma, lines without a comma skipped);
the date inside the line is ignored. Each micro-batch counts its lines per
(slide-sized bucket, level), expands the counts into the windows that contain the
bucket, and adds them to the stored totals of those windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.plans.logs import leveled_lines
from learnlytics.streaming.totals import TotalsTable, slot_of
from learnlytics.streaming.watch import expand_buckets


def level_buckets(lines: DataFrame, slide: str = "5 seconds", time_col: str = "received_at") -> DataFrame:
    """Lines per (slide bucket of ``time_col``, level)."""
    return (
        leveled_lines(lines)
        .groupBy(F.window(time_col, slide).alias("b"), "level")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("b.start").alias("bucket_start"), "level", "lines")
    )


def sliding_level_counts(
    buckets: DataFrame, length_seconds: int = 120, slide_seconds: int = 5
) -> DataFrame:
    """window_start, window_end, level, lines over windows of ``length_seconds`` every ``slide_seconds``."""
    return expand_buckets(buckets, "level", length_seconds, slide_seconds, measure="lines").select(
        "window_start", "window_end", "level", F.col("total").cast("bigint").alias("lines")
    )


WINDOW_LINES = "window_start timestamp, window_end timestamp, level string, lines bigint"


def sliding_totals(path: str) -> TotalsTable:
    """The table of lines per two-minute window and level, in slots of an hour."""
    return TotalsTable(
        path,
        lambda batch: sliding_level_counts(level_buckets(batch)),
        ["window_start", "window_end", "level"],
        ["lines"],
        slot_of("window_start", 3600),
    )


# Reference SQL (DuckDB dialect) for the result after the whole feed is read.

LOG_LEVEL_SLIDING_COUNTS_SQL = r"""
WITH clean AS (
  SELECT received_at, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM server_logs),
kept AS (
  SELECT received_at, split_part(line, ',', 1) AS level FROM clean
  WHERE line <> '' AND NOT starts_with(line, 'level,datetime') AND contains(line, ',')),
w AS (
  SELECT floor(epoch(received_at) / 5) * 5 - k * 5 AS s, level FROM kept, range(24) t(k))
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 120) AS window_end, level,
       CAST(count(*) AS BIGINT) AS lines
FROM w GROUP BY ALL
"""
