"""Server-log reports: parsing rules, small cases and SQL oracles."""

from __future__ import annotations

import datetime as dt

import pytest

from learnlytics import catalog
from learnlytics.plans import logs
from learnlytics.sources.tables import SERVER_LOGS
from tests.oracle import assert_same_rows

ORACLES = [
    ("log_level_counts", logs.LOG_LEVEL_COUNTS_SQL),
    ("log_group_profile", logs.LOG_GROUP_PROFILE_SQL),
    ("log_bad_lines", logs.LOG_BAD_LINES_SQL),
    ("log_lines_parsed", logs.LOG_LINES_PARSED_SQL),
    ("log_monthly_report", logs.LOG_MONTHLY_REPORT_SQL),
    ("log_monthly_report_calendar", logs.LOG_MONTHLY_REPORT_CALENDAR_SQL),
    ("log_monthly_pivot_filled", logs.LOG_MONTHLY_PIVOT_FILLED_SQL),
    ("log_level_month_grid", logs.LOG_LEVEL_MONTH_GRID_SQL),
    ("log_latest_per_level", logs.LOG_LATEST_PER_LEVEL_SQL),
    ("log_report_total", logs.LOG_REPORT_TOTAL_SQL),
    ("log_monthly_report_sql", logs.LOG_MONTHLY_REPORT_SQL_SQL),
]

R = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("name,sql", ORACLES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_oracles(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(catalog, name)(spark, data_dir), sql, data_dir)


@pytest.fixture()
def sample(spark):
    # Log lines made up for the test, including deliberately broken dates,
    # blanks, a header and a truncated line.
    values = [
        "INFO,2018-7-3 6:45:09",
        "level,datetime",
        "ERROR,2016-03-27 23:10:4\r",
        "TRACE,2015-4-31 7:8:9",
        "",
        "  ERROR,2017-3-8 12:30:00  ",
        "INFO,2016-07-31 08:09:10",
        "half a li",
        "   ",
        "TRACE,2017-7-19 0:0:1",
        "TRACE,2018-0-5 7:8:9",
        "INFO,2018-5-5 25:0:0",
        "INFO,2018-5-5 7:60:0",
        "ERROR,20",
        "INFO,2016-11-2 10:20:30",
    ]
    return spark.createDataFrame([(v, R) for v in values], SERVER_LOGS)


def test_parse_and_reasons(sample):
    bad = sorted((r.value, r.reason) for r in logs.bad_lines(sample).collect())
    assert bad == sorted([
        ("TRACE,2015-4-31 7:8:9", "bad_datetime"),
        ("TRACE,2018-0-5 7:8:9", "bad_datetime"),
        ("INFO,2018-5-5 25:0:0", "bad_datetime"),
        ("INFO,2018-5-5 7:60:0", "bad_datetime"),
        ("ERROR,20", "bad_datetime"),
        ("half a li", "no_comma"),
    ])
    parsed = {(r.level, r.day_label) for r in logs.parsed_lines(sample).collect()}
    assert ("ERROR", "2016 March 27") in parsed and ("ERROR", "2017 March 08") in parsed


def test_latest_compares_times(sample):
    got = {r.level: r.latest_text for r in logs.latest_per_level(logs.parsed_lines(sample)).collect()}
    assert got == {"INFO": "2018-7-3 6:45:09", "ERROR": "2017-3-8 12:30:00", "TRACE": "2017-7-19 0:0:1"}


def test_report_and_bad_lines_from_one_pass(sample):
    counts, bad = logs.monthly_groups(sample.union(sample))
    once = logs.monthly_report(logs.parsed_lines(sample.union(sample))).collect()
    assert logs.ranked_months(counts).collect() == once
    assert sorted((r.value, r.reason, r.copies) for r in bad.collect()) == sorted((r.value, r.reason, 2) for r in logs.bad_lines(sample).collect())


def test_daily_errors_hand_on_for_a_week(spark):
    # Log lines made up for the test.
    lines = ["ERROR,2016-2-27 1:2:3", "INFO,2016-2-27 1:2:3", "FATAL,2016-03-01 0:0:0", "error,2016-3-1 0:0:0", "ERROR,2016-2-30 1:1:1", "WARN,2016-3-15 9:9:9"]
    rows = logs.daily_errors(spark.createDataFrame([(v,) for v in lines], "value string")).orderBy("day").collect()
    assert len(rows) == 18 and (rows[0].day, rows[-1].day) == (dt.date(2016, 2, 27), dt.date(2016, 3, 15))
    got = {r.day.isoformat(): (r.lines, r.errors, r.week_error_share) for r in rows}
    assert got["2016-02-28"] == (0, 0, 0.5) and got["2016-03-01"] == (2, 1, 0.5) and got["2016-03-05"] == (0, 0, 0.5)
    assert got["2016-03-08"] == (0, 0, None) and got["2016-03-15"] == (1, 0, 0.0)
    assert logs.daily_errors(spark.createDataFrame([], "value string")).count() == 0


def test_calendar_report_order(sample):
    rows = logs.monthly_report_calendar(logs.parsed_lines(sample)).collect()
    assert [(r.position, r.label, r.total) for r in rows] == [
        (1, "ERROR:March", 2), (2, "INFO:July", 2), (3, "TRACE:July", 1), (4, "INFO:November", 1),
    ]


def test_misspelled_month_column_is_zero(sample):
    months = ["March", "Julyy"]
    (row,) = logs.monthly_pivot_filled(logs.parsed_lines(sample), months).where("level = 'INFO'").collect()
    assert (row.march, row.julyy) == (0, 0)


def test_discovered_pivot_has_nulls(sample):
    wide = logs.monthly_pivot(logs.parsed_lines(sample))
    assert wide.columns == ["level", "July", "March", "November"]
    row = {r.level: r for r in wide.collect()}["INFO"]
    assert row.March is None and row.July == 2


def test_group_profile(sample):
    rows = logs.level_group_profile(sample).collect()
    assert {r.level for r in rows} == {"INFO", "ERROR", "TRACE"}
    assert all(r.n_levels == 3 for r in rows)


def test_sql_report_order(sample):
    rows = logs.monthly_report_sql(logs.parsed_lines(sample)).collect()
    assert [(r.position, r.level, r.month_num) for r in rows] == [
        (1, "ERROR", 3), (2, "INFO", 7), (3, "TRACE", 7), (4, "INFO", 11),
    ]


def test_message_style_levels(spark):
    # Log messages made up for the test.
    values = ["INFO: cache warmed", "DEBUG: worker joined", "INFO: queue drained", "TRACE: tick", "DEBUG: worker left"]
    df = spark.createDataFrame([(v, R) for v in values], SERVER_LOGS)
    got = {r.level: r.lines for r in logs.level_counts(df, separator=":").collect()}
    assert got == {"INFO": 2, "DEBUG": 2, "TRACE": 1}
    profile = logs.level_group_profile(df, separator=":").collect()
    assert {r.n_levels for r in profile} == {3}


def test_month_numbers_from_names(spark):
    from pyspark.sql import functions as F

    from learnlytics.functions.dates import MONTH_NAMES, month_number
    from learnlytics.functions.rules import register_rule_functions

    df = spark.createDataFrame([(m,) for m in MONTH_NAMES + ["Decemberr", None]], "m string")
    got = [r.n for r in df.select(month_number(F.col("m")).alias("n")).collect()]
    assert got == list(range(1, 13)) + [None, None]
    register_rule_functions(spark)
    df.createOrReplaceTempView("month_cases")
    via_sql = [r.n for r in spark.sql("SELECT month_num(m) AS n FROM month_cases").collect()]
    assert via_sql == got


def test_datetime_parse_matches_python_calendar(spark):
    import random

    from pyspark.sql import functions as F

    from learnlytics.functions.dates import datetime_fields, split_datetime

    rng = random.Random(11)

    def field(v, pad):
        return f"{v:02d}" if pad else str(v)

    cases = []
    for _ in range(3000):
        y = rng.choice([1999, 2015, 2016, 2018, 2020, 2100, 999, 10000])
        mo, d = rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        text = f"{y}-{field(mo, rng.random() < .5)}-{field(d, rng.random() < .5)} " + ":".join(
            field(v, rng.random() < .5) for v in (h, mi, s)
        )
        cases.append(text)
    cases += ["2016-2-29 0:0:0", "2015-2-29 0:0:0", "2016-12-31 23:59:59", "2016-1-1 1:2", "x"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    parsed = split_datetime(df, "t").select("t", datetime_fields(F.col("dt_parts"))["instant"].alias("i"))
    got = {r.t: r.i for r in parsed.collect()}

    def expected(text):
        import re

        m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", text)
        if not m:
            return None
        try:
            return dt.datetime(*map(int, m.groups()))
        except ValueError:
            return None

    for text in cases:
        assert got[text] == expected(text), text


def test_packed_time_text_round_trip(spark):
    from pyspark.sql import functions as F

    from learnlytics.functions.dates import (
        datetime_fields,
        packed_time_text,
        padding_bits,
        split_datetime,
        unpack_text,
        unpack_time,
    )

    texts = ["2016-12-31 23:59:59", "2016-2-9 4:05:06", "0999-01-1 0:0:00", "1969-7-20 20:17:40",
             "2015-04-21 14:32:21", "2015-4-21 14:32:21", "9999-12-31 23:59:59"]
    df = split_datetime(spark.createDataFrame([(t,) for t in texts], "t string"), "t")
    packed = df.select(
        "t",
        datetime_fields(F.col("dt_parts"))["instant"].alias("i"),
        packed_time_text(
            datetime_fields(F.col("dt_parts"))["instant"], padding_bits(F.col("dt_parts"))
        ).alias("p"),
    )
    rows = packed.select("t", "i", unpack_time(F.col("p")).alias("i2"), unpack_text(F.col("p")).alias("t2")).collect()
    for r in rows:
        assert r.t2 == r.t and r.i2 == r.i


def test_unusual_line_ends_are_bad_lines(spark):
    # Lines made up for the test: a date-time followed by a line end other than CR or LF.
    values = [f"INFO,2016-1-2 3:4:5{end}" for end in ("\u0085", "\u2028", "\u2029")]
    df = spark.createDataFrame([(v, R) for v in [*values, "INFO,2016-1-2 3:4:5"]], SERVER_LOGS)
    assert sorted(r.value for r in logs.bad_lines(df).collect()) == sorted(values)
    parsed = logs.parsed_lines(df)
    assert [r.total for r in logs.monthly_report(parsed).collect()] == [1]
    assert [r.January for r in logs.monthly_pivot(parsed).collect()] == [1]
    assert logs.latest_per_level(parsed).count() == 1
