"""Streams: results after the whole feed equal SQL over the table; restarts do not double count."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from learnlytics import catalog
from learnlytics.sources.tables import read_table
from learnlytics.streaming import feeds
from learnlytics.streaming import jobs as stream_jobs
from learnlytics.streaming import logs as stream_logs
from learnlytics.streaming import totals, watch
from tests.oracle import assert_same_rows

ORACLES = [
    ("view_records_ingest", watch.VIEW_RECORDS_INGEST_SQL),
    ("watch_time_tumbling", watch.WATCH_TIME_TUMBLING_SQL),
    ("watch_time_sliding", watch.WATCH_TIME_SLIDING_SQL),
    ("watch_time_leaderboard", watch.WATCH_TIME_LEADERBOARD_SQL),
    ("watch_time_daily_once", watch.WATCH_TIME_DAILY_ONCE_SQL),
    ("watch_time_by_course", watch.WATCH_TIME_BY_COURSE_SQL),
    ("watch_events_enriched", watch.WATCH_EVENTS_ENRICHED_SQL),
    ("log_level_sliding_counts", stream_logs.LOG_LEVEL_SLIDING_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_oracles(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(catalog, name)(spark, data_dir), sql, data_dir)


def _land_in_parts(spark, data_dir, name, folder, parts):
    table = read_table(spark, data_dir, name)
    chunks = table.randomSplit([1.0] * parts, seed=3)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_restart_resumes_without_double_counting(spark, sf001, scratch):
    staged = _land_in_parts(spark, sf001, "view_records", f"{scratch}/staged", 3)
    landing = f"{scratch}/landing"
    work = f"{scratch}/work"
    shutil.copytree(staged[0], f"{landing}/a")
    first = stream_jobs.tumbling_watch_time(feeds.folder_stream(spark, f"{landing}/*", "view_records"), work)
    first_total = first.agg(F.sum("watch_time")).first()[0]
    for i, part in enumerate(staged[1:], start=1):
        shutil.copytree(part, f"{landing}/{'abc'[i]}")
    again = stream_jobs.tumbling_watch_time(
        feeds.folder_stream(spark, f"{landing}/*", "view_records", max_files_per_trigger=1), work
    )
    total = again.agg(F.sum("watch_time")).first()[0]
    n = read_table(spark, sf001, "view_records").count()
    assert first_total < total == 5 * n


def test_ingest_restart_lands_each_record_once(spark, sf001, scratch):
    staged = _land_in_parts(spark, sf001, "view_records", f"{scratch}/staged", 2)
    landing = f"{scratch}/landing"
    work = f"{scratch}/work"
    shutil.copytree(staged[0], f"{landing}/a")
    stream_jobs.ingest_records(feeds.folder_stream(spark, f"{landing}/*", "view_records"), work)
    shutil.copytree(staged[1], f"{landing}/b")
    table = stream_jobs.ingest_records(feeds.folder_stream(spark, f"{landing}/*", "view_records"), work)
    n = read_table(spark, sf001, "view_records").count()
    assert table.count() == n
    assert table.select("partition", "offset").distinct().count() == n


def test_watermark_drops_only_late_and_open(spark, sf001, scratch):
    got = stream_jobs.watermarked_watch_time(
        feeds.table_stream(spark, sf001, "view_records"), f"{scratch}/wm"
    )
    full = catalog.watch_time_tumbling(spark, sf001)
    assert 0.95 * full.count() <= got.count() <= full.count()
    extra = got.join(full, ["window_start", "course_name", "watch_time"], "left_anti").count()
    assert extra == 0


def test_leaderboard_over_many_batches_equals_sql(spark, sf001, scratch):
    from tests.oracle import assert_same_rows

    staged = _land_in_parts(spark, sf001, "view_records", f"{scratch}/landing", 4)
    assert len(staged) == 4
    stream = feeds.folder_stream(spark, f"{scratch}/landing/*", "view_records", max_files_per_trigger=1)
    board = stream_jobs.watch_time_leaderboard(stream, f"{scratch}/work")
    assert_same_rows(board, watch.WATCH_TIME_LEADERBOARD_SQL, sf001)


def test_log_sliding_over_many_batches_equals_sql(spark, sf001, scratch):
    from tests.oracle import assert_same_rows

    _land_in_parts(spark, sf001, "server_logs", f"{scratch}/landing", 3)
    stream = feeds.folder_stream(spark, f"{scratch}/landing/*", "server_logs", max_files_per_trigger=1)
    counts = stream_jobs.sliding_level_counts(stream, f"{scratch}/work")
    assert_same_rows(counts, stream_logs.LOG_LEVEL_SLIDING_COUNTS_SQL, sf001)


def test_socket_feed_shape_without_connecting(spark):
    lines = feeds.socket_lines(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["value", "received_at"]


def test_kafka_feed_needs_the_connector(spark):
    with pytest.raises(Exception, match="(?i)kafka"):
        feeds.kafka_records(spark, "localhost:9092", "viewrecords")


@pytest.mark.parametrize("given, position", [({}, "latest"), ({"starting_offsets": "earliest", "maxOffsetsPerTrigger": "500"}, "earliest")])
def test_kafka_feed_options(given, position):
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.option.return_value = reader
    assert feeds.kafka_records(session, "broker:9092", "viewrecords", **given) is reader.load.return_value
    session.readStream.format.assert_called_once_with("kafka")
    expected = {"kafka.bootstrap.servers": "broker:9092", "subscribe": "viewrecords", "startingOffsets": position}
    expected |= {k: v for k, v in given.items() if k != "starting_offsets"}
    assert dict(call.args for call in reader.option.call_args_list) == expected


def test_console_preview_runs(spark, sf001, scratch):
    from learnlytics.streaming.runner import console_preview

    query = console_preview(watch.tumbling_watch_time(watch.decode_records(
        feeds.table_stream(spark, sf001, "view_records"))), rows=3)
    try:
        query.processAllAvailable()
        assert query.lastProgress is not None
    finally:
        query.stop()


def test_rerun_without_new_input_returns_the_published_table(spark, sf001, scratch):
    first = stream_jobs.tumbling_watch_time(feeds.table_stream(spark, sf001, "view_records"), f"{scratch}/w")
    again = stream_jobs.tumbling_watch_time(feeds.table_stream(spark, sf001, "view_records"), f"{scratch}/w")
    assert first.count() == again.count() > 0
    assert first.exceptAll(again).count() == 0


def test_table_stream_reads_a_folder_table(spark, sf001, scratch):
    read_table(spark, sf001, "view_records").repartition(3).write.parquet(f"{scratch}/t/view_records.parquet")
    ingested = stream_jobs.ingest_records(feeds.table_stream(spark, f"{scratch}/t", "view_records"), f"{scratch}/w")
    assert ingested.count() == read_table(spark, sf001, "view_records").count()


def test_watermark_drops_a_record_that_arrives_too_late(spark, scratch):
    import time

    from learnlytics.sources.tables import VIEW_RECORDS

    def at(minute):
        return dt.datetime(2026, 5, 4, 10, minute, tzinfo=dt.timezone.utc)

    # Watch records made up for the test: the third file brings one record
    # 26 minutes behind the latest time seen two batches earlier. Spark judges
    # late input against the watermark of the batch before, so the record is
    # dropped only once that watermark has moved past its window.
    batches = [
        [(b"A", 0, 0, at(0)), (b"A", 0, 1, at(30)), (b"B", 0, 2, at(31))],
        [(b"B", 0, 3, at(29))],
        [(b"A", 0, 4, at(5))],
        [(b"C", 0, 5, at(59))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(
            [(None, v, "views", p, o, t, 0) for v, p, o, t in rows], VIEW_RECORDS
        ).coalesce(1).write.parquet(f"{scratch}/land/f{i}")
        time.sleep(1.1)
    stream = feeds.folder_stream(spark, f"{scratch}/land/*", "view_records", max_files_per_trigger=1)
    got = stream_jobs.watermarked_watch_time(stream, f"{scratch}/w", lateness="10 minutes")
    cells = {(r.window_start.minute, r.course_name): r.watch_time for r in got.collect()}
    assert (4, "A") not in cells  # 10:05 arrived after the watermark passed 10:20
    assert cells[(0, "A")] == 5 and cells[(30, "A")] == 5
    assert cells[(30, "B")] == 5 and cells[(28, "B")] == 5


def test_daily_totals_over_restarts_equal_sql(spark, sf001, scratch):
    staged = _land_in_parts(spark, sf001, "view_records", f"{scratch}/staged", 5)
    for k, upto in enumerate((2, 5)):
        for part in staged[:upto]:
            shutil.copytree(part, f"{scratch}/landing/{os.path.basename(part)}", dirs_exist_ok=True)
        stream = feeds.folder_stream(spark, f"{scratch}/landing/*", "view_records", max_files_per_trigger=1)
        found = stream_jobs.daily_watch_time_once(stream, f"{scratch}/work")
        if k:
            assert_same_rows(found, watch.WATCH_TIME_DAILY_ONCE_SQL, sf001)


def _minute(minute, name="A"):
    # Watch records made up for the test.
    return (0, minute, dt.datetime(2026, 5, 4, minute // 60, minute % 60, tzinfo=dt.timezone.utc), name)


def test_a_batch_rewrites_only_the_slots_it_touches_and_may_be_replayed(spark, scratch):
    table = watch.sliding_totals(f"{scratch}/t", report=watch.leaderboard)
    schema = "partition int, offset long, event_time timestamp, course_name string"
    batches = [[_minute(m, n) for m in range(0, 1200, 7) for n in "AB"], [_minute(700)], [_minute(700, "C")], [_minute(701)], [_minute(702)]]
    frames = [spark.createDataFrame(rows, schema) for rows in batches]
    for k, frame in enumerate(frames):
        table.merge(frame, k)
        if k == 2:
            table.merge(frame, k)
    slots = totals.current_slots(spark, table.totals)
    first = slot_number("2026-05-04 10:00")
    # The windows over 11:40 to 11:42 start from 10:41 on.
    assert {s for s, b in slots.items() if b > 0} == {first, first + 1} and len(slots) == 21
    stored = glob.glob(f"{scratch}/t/totals/batch=*/slot={first}")
    assert len(stored) == 2 and not glob.glob(f"{scratch}/t/changes/*")
    whole = spark.createDataFrame([row for rows in batches for row in rows], schema)
    expected = watch.leaderboard(watch.sliding_from_buckets(watch.slide_buckets(whole)))
    got = table.read(spark)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def slot_number(text):
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp()) // 3600


def test_an_unfinished_batch_is_not_read(spark, scratch):
    table = watch.sliding_totals(f"{scratch}/t")
    schema = "partition int, offset long, event_time timestamp, course_name string"
    table.merge(spark.createDataFrame([_minute(5)], schema), 0)
    before = sorted(table.read(spark).collect())
    table.merge(spark.createDataFrame([_minute(5)], schema), 1)
    # As if the job had stopped while it was writing.
    os.remove(f"{scratch}/t/totals/batch=1/_SUCCESS")
    assert sorted(table.read(spark).collect()) == before


def test_complete_results_keep_the_newest_two(spark, sf001, scratch):
    _land_in_parts(spark, sf001, "view_records", f"{scratch}/landing", 5)
    stream = feeds.folder_stream(spark, f"{scratch}/landing/*", "view_records", max_files_per_trigger=1)
    stream_jobs.watch_time_by_course(stream, f"{scratch}/work")
    assert len(glob.glob(f"{scratch}/work/table/batch=*")) == 2
