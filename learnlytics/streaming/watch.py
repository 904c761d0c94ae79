"""Watch-time streams over the message-queue feed of watch records.

Each record's value is a course title (UTF-8 bytes); each record is worth a
fixed number of watch units. Windows are on record time, ``[start, end)`` and
aligned to the epoch.

Sliding windows are not expanded per record. Each micro-batch first counts its
records per (slide-sized bucket, course); only those counts are expanded into the
windows that contain the bucket, and added to the stored totals of those windows.
For a window length that is a multiple of the slide this gives exactly the
sliding-window counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.operators.ranking import top_n_per_group
from learnlytics.streaming.totals import SLOT, TotalsTable, slot_of

UNITS_PER_RECORD = 5


def decode_records(records: DataFrame) -> DataFrame:
    """partition, offset, event_time (record timestamp), course_name (value as UTF-8, unchanged)."""
    return records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("event_time"),
        F.col("value").cast("string").alias("course_name"),
    )


def tumbling_watch_time(
    decoded: DataFrame, length: str = "2 minutes", units: int = UNITS_PER_RECORD
) -> DataFrame:
    """window_start, window_end, course_name, watch_time per tumbling window; no lateness bound."""
    return (
        decoded.groupBy(F.window("event_time", length).alias("w"), "course_name")
        .agg((F.count(F.lit(1)) * units).cast("bigint").alias("watch_time"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "course_name",
            "watch_time",
        )
    )


def watermarked_watch_time(
    decoded: DataFrame,
    length: str = "2 minutes",
    lateness: str = "10 minutes",
    units: int = UNITS_PER_RECORD,
) -> DataFrame:
    """Tumbling watch time that emits each window once the watermark passes its end.

    The watermark trails the latest event time seen by ``lateness``; windows
    that end before it are emitted once and their state is dropped, which
    bounds the state (use append mode). A record whose window ended before the
    watermark of the previous micro-batch is dropped; Spark judges lateness
    against that watermark, so a record may slip in during the one batch in
    which the watermark first passes its window.
    """
    return tumbling_watch_time(decoded.withWatermark("event_time", lateness), length, units)


def slide_buckets(decoded: DataFrame, slide: str = "1 minute") -> DataFrame:
    """Records per (slide bucket, course)."""
    return decoded.groupBy(F.window("event_time", slide).alias("b"), "course_name").agg(
        F.count(F.lit(1)).alias("records")
    ).select(F.col("b.start").alias("bucket_start"), "course_name", "records")


def expand_buckets(
    buckets: DataFrame,
    key: str,
    length_seconds: int,
    slide_seconds: int,
    measure: str = "records",
) -> DataFrame:
    """Sum bucket counts into every sliding window that contains the bucket.

    A bucket starting at b lies in the windows starting at b - k * slide for
    k = 0 .. length / slide - 1. Output: window_start, window_end, key, total.
    """
    per_window = length_seconds // slide_seconds
    start_seconds = F.unix_seconds(F.col("bucket_start")) - F.col("k") * slide_seconds
    return (
        buckets.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))))
        .withColumn("window_start", F.timestamp_seconds(start_seconds))
        .groupBy("window_start", key)
        .agg(F.sum(measure).alias("total"))
        .withColumn(
            "window_end",
            F.timestamp_seconds(F.unix_seconds(F.col("window_start")) + length_seconds),
        )
        .select("window_start", "window_end", key, "total")
    )


def sliding_from_buckets(
    buckets: DataFrame,
    length_seconds: int = 3600,
    slide_seconds: int = 60,
    units: int = UNITS_PER_RECORD,
) -> DataFrame:
    """window_start, window_end, course_name, watch_time over sliding windows."""
    return expand_buckets(buckets, "course_name", length_seconds, slide_seconds).select(
        "window_start",
        "window_end",
        "course_name",
        (F.col("total") * units).cast("bigint").alias("watch_time"),
    )


WINDOW_TOTALS = "window_start timestamp, window_end timestamp, course_name string, watch_time bigint"
LEADERBOARD = "window_start timestamp, window_end timestamp, rank int, course_name string, watch_time bigint"
DAILY_TOTALS = "day date, course_name string, records bigint, events bigint"


def sliding_totals(path: str, report: Callable[[DataFrame], DataFrame] | None = None) -> TotalsTable:
    """The table of watch time per trailing hour and course, in slots of an hour."""
    return TotalsTable(
        path,
        lambda batch: sliding_from_buckets(slide_buckets(batch)),
        ["window_start", "window_end", "course_name"],
        ["watch_time"],
        slot_of("window_start", 3600),
        report,
    )


def leaderboard(windows: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` courses per window: window_start, window_end, rank, course_name, watch_time.

    Order: watch_time descending, then course_name. The per-window limit is
    applied before the shuffle, so each window moves at most ``n`` rows per task.
    """
    order = [F.col("watch_time").desc(), F.col("course_name").asc()]
    return top_n_per_group(windows, ["window_start"], order, n).select(
        "window_start", "window_end", F.col("rank").cast("int"), "course_name", "watch_time"
    )


def sent_and_first(decoded: DataFrame) -> DataFrame:
    """Every record as sent, and once more, with ``first``, the first of those that are one event.

    Records that agree in partition, value and time are one event sent again. The
    stream keeps the events it has seen, however old: put the state in RocksDB
    (see ``session.py``), where it may outgrow memory.
    """
    seen = decoded.dropDuplicates(["partition", "course_name", "event_time"])
    return decoded.withColumn("first", F.lit(False)).unionByName(seen.withColumn("first", F.lit(True)))


def daily_totals(path: str) -> TotalsTable:
    """The table of records and events per UTC day and course, in slots of a day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int")).alias("day")

    def changes(batch: DataFrame) -> DataFrame:
        return batch.groupBy(day, "course_name").agg(F.count_if(~F.col("first")).alias("records"), F.count_if("first").alias("events"))

    return TotalsTable(path, changes, ["day", "course_name"], ["records", "events"], F.unix_date("day").cast("long").alias(SLOT))


def daily_watch_time(totals: DataFrame, units: int = UNITS_PER_RECORD) -> DataFrame:
    """day, course_name, events, resent, watch_time from the daily totals."""
    return totals.select(
        "day",
        "course_name",
        "events",
        (F.col("records") - F.col("events")).alias("resent"),
        (F.col("events") * units).alias("watch_time"),
    )


def watch_time_by_course_sql(decoded: DataFrame, view_name: str, units: int = UNITS_PER_RECORD) -> DataFrame:
    """Running records and watch time per course, stated in SQL over a named streaming view."""
    decoded.createOrReplaceTempView(view_name)
    return decoded.sparkSession.sql(
        f"SELECT course_name, count(*) AS records, CAST(count(*) * {int(units)} AS BIGINT) AS watch_time "
        f"FROM {view_name} GROUP BY course_name"
    )


def enrich_with_course(decoded: DataFrame, titles: DataFrame) -> DataFrame:
    """Attach course_id by exact title match; unknown titles keep a null id.

    A stream-static left join against the title table. A title shared by two courses yields two rows.
    """
    lookup = titles.select(F.col("title").alias("course_name"), "course_id")
    return decoded.join(lookup, "course_name", "left").select(
        "partition", "offset", "event_time", "course_name", "course_id"
    )


# Reference SQL (DuckDB dialect) for the results after the whole feed is read.

VIEW_RECORDS_INGEST_SQL = """
SELECT "partition", "offset", "timestamp" AS event_time, decode(value) AS course_name
FROM view_records
"""

WATCH_TIME_TUMBLING_SQL = """
SELECT to_timestamp(floor(epoch("timestamp") / 120) * 120) AS window_start,
       to_timestamp(floor(epoch("timestamp") / 120) * 120 + 120) AS window_end,
       decode(value) AS course_name, CAST(count(*) * 5 AS BIGINT) AS watch_time
FROM view_records GROUP BY ALL
"""

WATCH_TIME_SLIDING_SQL = """
WITH b AS (SELECT floor(epoch("timestamp") / 60) * 60 AS b, decode(value) AS course_name FROM view_records),
w AS (SELECT b - k * 60 AS s, course_name FROM b, range(60) t(k))
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 3600) AS window_end, course_name,
       CAST(count(*) * 5 AS BIGINT) AS watch_time
FROM w GROUP BY ALL
"""

WATCH_TIME_LEADERBOARD_SQL = f"""
WITH s AS ({WATCH_TIME_SLIDING_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY watch_time DESC, course_name) AS rk
      FROM s)
SELECT window_start, window_end, CAST(rk AS INTEGER) AS rank, course_name, watch_time FROM r WHERE rk <= 10
"""

WATCH_TIME_DAILY_ONCE_SQL = """
WITH e AS (
  SELECT "partition", value, "timestamp" AS t, count(*) AS sent FROM view_records GROUP BY ALL)
SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS day, decode(value) AS course_name, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(sent) - count(*) AS BIGINT) AS resent, CAST(count(*) * 5 AS BIGINT) AS watch_time
FROM e GROUP BY ALL
"""

WATCH_TIME_BY_COURSE_SQL = """
SELECT decode(value) AS course_name, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) * 5 AS BIGINT) AS watch_time
FROM view_records GROUP BY 1
"""

WATCH_EVENTS_ENRICHED_SQL = """
SELECT r."partition", r."offset", r."timestamp" AS event_time, decode(r.value) AS course_name, t.course_id
FROM view_records r LEFT JOIN course_titles t ON t.title = decode(r.value)
"""
