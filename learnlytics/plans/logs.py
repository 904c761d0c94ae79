"""Server-log reports from raw collected lines ``LEVEL,datetime``.

Cleaning, shared by every report: strip characters up to U+0020 from both
ends (so a trailing CR goes), skip empty lines and header lines (``level,
datetime``, wherever they occur), take the level as the text before the first
comma. Parsing: the rest must be a real date-time ``y-M-d H:m:s`` with a
four-digit year; it is read as UTC without any session time-zone dependence.

All reports aggregate by level and month -- a handful of keys -- with map-side
partial aggregation, so shuffles carry a few rows per task. Monthly reports key
on the month *name*, merging years.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.dates import (
    MONTH_NAMES,
    datetime_fields,
    day_label,
    month_name,
    packed_time_text,
    padding_bits,
    split_datetime,
    unpack_text,
    unpack_time,
)
from learnlytics.functions.rules import register_rule_functions
from learnlytics.functions.text import strip_edges
from learnlytics.operators.quality import GateResult, quality_gate
from learnlytics.operators.ranking import global_position, top_n
from learnlytics.sources.workspace import written

HEADER = "level,datetime"


def kept_lines(logs: DataFrame) -> DataFrame:
    """Non-blank, non-header lines with ``line`` (stripped) and ``has_comma``."""
    line = strip_edges(F.col("value"))
    return (
        logs.withColumn("line", line)
        .where((F.col("line") != "") & ~F.col("line").startswith(HEADER))
        .withColumn("has_comma", F.col("line").contains(","))
    )


def leveled_lines(logs: DataFrame, separator: str = ",") -> DataFrame:
    """Kept lines holding ``separator``, with ``level`` (text before it) and the rest as ``datetime``.

    The separator is a comma for collected CSV-style lines; message-style
    lines such as ``WARN: disk full`` use a colon.
    """
    line = F.col("line")
    return (
        kept_lines(logs)
        .where(line.contains(separator))
        .withColumn("level", F.substring_index(line, separator, 1))
        .withColumn(
            "datetime", F.substr(line, F.instr(line, separator) + F.lit(len(separator)))
        )
    )


def classified_lines(logs: DataFrame) -> DataFrame:
    """Every kept line with its parse and a ``reason`` (null when it parses).

    Reasons: ``no_comma`` or ``bad_datetime``.
    """
    kept = kept_lines(logs)
    level = F.when(F.col("has_comma"), F.substring_index("line", ",", 1))
    text = F.when(F.col("has_comma"), F.expr("substr(line, instr(line, ',') + 1)"))
    split = split_datetime(kept.withColumn("level", level).withColumn("datetime", text), "datetime")
    parsed = (
        split.withColumn("dt", datetime_fields(F.col("dt_parts")))
        .withColumn("pad_bits", padding_bits(F.col("dt_parts")))
        .drop("dt_parts")
    )
    reason = (
        F.when(~F.col("has_comma"), "no_comma")
        .when(F.col("dt.instant").isNull(), "bad_datetime")
    )
    return parsed.withColumn("reason", reason)


def parsed_lines(logs: DataFrame) -> DataFrame:
    """Valid lines: level, event_time, month_name, month_num, day_label, received_at, datetime, pad_bits.

    ``pad_bits`` records which fields of the text were zero-padded (see
    ``functions.dates.padding_bits``).
    """
    valid = classified_lines(logs).where(F.col("reason").isNull())
    return valid.select(
        "level",
        F.col("dt.instant").alias("event_time"),
        month_name(F.col("dt.month")).alias("month_name"),
        F.col("dt.month").cast("int").alias("month_num"),
        day_label(F.col("dt.year"), F.col("dt.month"), F.col("dt.day")).alias("day_label"),
        "received_at",
        "datetime",
        "pad_bits",
    )


def bad_lines(logs: DataFrame) -> DataFrame:
    """Kept lines that fail to parse: value, received_at (both unchanged) and reason."""
    return classified_lines(logs).where(F.col("reason").isNotNull()).select(
        "value", "received_at", "reason"
    )


def stage_parsed_lines(logs: DataFrame, out_dir: str) -> GateResult:
    """Write parsed lines and a quarantine of unparseable ones in one pass.

    ``valid`` holds level, event_time, month_name, month_num, day_label,
    received_at and the datetime text; ``quarantine`` holds value,
    received_at and reason.
    """
    rows = classified_lines(logs).select(
        "value",
        "received_at",
        "level",
        "datetime",
        F.col("dt.instant").alias("event_time"),
        month_name(F.col("dt.month")).alias("month_name"),
        F.col("dt.month").cast("int").alias("month_num"),
        F.when(
            F.col("reason").isNull(),
            day_label(F.col("dt.year"), F.col("dt.month"), F.col("dt.day")),
        ).alias("day_label"),
        F.when(F.col("reason").isNull(), F.col("pad_bits")).alias("pad_bits"),
        "reason",
    )
    gate = quality_gate(rows, "reason", out_dir)
    valid = gate.valid.select(
        "level",
        "event_time",
        "month_name",
        "month_num",
        "day_label",
        "received_at",
        "datetime",
        "pad_bits",
    )
    quarantine = gate.quarantine.select("value", "received_at", "reason")
    return GateResult(valid, quarantine, gate.valid_rows, gate.quarantined_rows)


def level_counts(logs: DataFrame, separator: str = ",") -> DataFrame:
    """Lines per level (the rest of the line is not checked): level, lines."""
    return leveled_lines(logs, separator).groupBy("level").agg(F.count(F.lit(1)).alias("lines"))


def level_group_profile(logs: DataFrame, separator: str = ",") -> DataFrame:
    """Lines per level plus n_levels, the number of level groups, on every row.

    Levels are free text, so dirty logs may hold any number of them. The level
    table is written once, then counted and returned.
    """
    counts = written(level_counts(logs, separator), "level-counts")
    return counts.withColumn("n_levels", F.lit(counts.count()).cast("bigint"))


def monthly_counts(parsed: DataFrame) -> DataFrame:
    """Valid lines per (level, month), years merged: level, month_num, month_name, total."""
    return (
        parsed.groupBy("level", "month_num")
        .agg(F.count(F.lit(1)).alias("total"))
        .withColumn("month_name", month_name(F.col("month_num")))
    )


def monthly_groups(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The monthly counts of the valid lines, and the bad lines, from one pass over the log.

    One aggregate gathers both: valid lines by level and month, bad ones whole,
    with ``reason`` and the number of ``copies``. It is written once.
    """
    valid = F.col("reason").isNull()
    groups = classified_lines(logs).groupBy(
        "reason",
        F.when(valid, F.col("level")).alias("level"),
        F.when(valid, F.col("dt.month").cast("int")).alias("month_num"),
        *[F.when(~valid, F.col(c)).alias(c) for c in ("value", "received_at")],
    )
    groups = written(groups.agg(F.count(F.lit(1)).alias("total")), "monthly-groups")
    counts = groups.where(valid).select("level", "month_num", "total", month_name(F.col("month_num")).alias("month_name"))
    bad = groups.where(~valid).select("value", "received_at", "reason", F.col("total").alias("copies"))
    return counts, bad


def monthly_report(parsed: DataFrame) -> DataFrame:
    """position, level, month_name, month_num, total; ordered by level, then month."""
    return ranked_months(monthly_counts(parsed))


def ranked_months(counts: DataFrame) -> DataFrame:
    """The monthly report from its counts."""
    ranked = global_position(counts, [F.col("level").asc(), F.col("month_num").asc()], "position")
    return ranked.select(
        F.col("position").cast("int"), "level", "month_name", "month_num", "total"
    ).orderBy("position")


def monthly_report_calendar(parsed: DataFrame, limit: int = 100) -> DataFrame:
    """First ``limit`` groups in calendar order, then level: position, label, total."""
    counts = monthly_counts(parsed)
    first = top_n(counts, [F.col("month_num").asc(), F.col("level").asc()], limit, "position")
    return first.select(
        F.col("position").cast("int"),
        F.concat_ws(":", "level", "month_name").alias("label"),
        "total",
    ).orderBy("position")


def monthly_pivot(parsed: DataFrame) -> DataFrame:
    """Level x month-name counts; month columns discovered from the data, empty cells null.

    The lines are counted once. Months are discovered in the written counts.
    """
    counts = written(monthly_counts(parsed), "month-counts")
    return counts.groupBy("level").pivot("month_name").agg(F.sum("total"))


def monthly_pivot_filled(parsed: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Level x month counts over a fixed month list, empty cells 0.

    Columns are the lower-cased month names. A listed name that matches no
    month (say a misspelling) yields a column of zeros; months not listed are
    not counted. With the list given, Spark needs no discovery pass.
    """
    names = MONTH_NAMES if months is None else months
    wide = parsed.groupBy("level").pivot("month_name", names).count()
    cols = [F.coalesce(F.col(f"`{m}`"), F.lit(0)).cast("bigint").alias(m.lower()) for m in names]
    return wide.select("level", *cols)


def level_month_grid(parsed: DataFrame) -> DataFrame:
    """Every level that occurs, paired with each month 1-12, with its count (0 when none).

    Built from the filled pivot -- one row per level -- unpacked into twelve
    rows, so no cross join is needed.
    """
    wide = monthly_pivot_filled(parsed)
    cells = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("month_num"),
                F.lit(m).alias("month_name"),
                F.col(m.lower()).alias("total"),
            )
            for i, m in enumerate(MONTH_NAMES)
        ]
    )
    return wide.select("level", F.inline(cells)).select("level", "month_num", "month_name", "total")


def latest_per_level(parsed: DataFrame) -> DataFrame:
    """Latest event time per level, compared as times, with the text of a line holding it.

    The time and the text's zero-padding are packed into one long whose
    maximum is taken with an ordinary hash aggregate (a maximum over a
    (time, text) pair would force a sort-based aggregate over every line);
    the text is rebuilt from the packed value. Among lines holding the latest
    time, the one with the most padding bits set is reported, so the result
    is the same on every run.
    """
    best = parsed.groupBy("level").agg(
        F.max(packed_time_text(F.col("event_time"), F.col("pad_bits"))).alias("packed")
    )
    return best.select(
        "level",
        unpack_time(F.col("packed")).alias("latest"),
        unpack_text(F.col("packed")).alias("latest_text"),
    )


def monthly_report_sql(parsed: DataFrame) -> DataFrame:
    """The monthly report stated in SQL over a named view, ordered by month then level.

    The month number comes from the registered ``month_num`` SQL function
    (a JVM-side SQL function, not Python). Columns: position, level,
    month_name, month_num, total.
    """
    spark = parsed.sparkSession
    register_rule_functions(spark)
    view = f"parsed_log_lines_{uuid.uuid4().hex[:12]}"
    parsed.createOrReplaceTempView(view)
    try:
        return spark.sql(
            f"""
            SELECT CAST(row_number() OVER (ORDER BY month_num, level) AS INT) AS position,
                   level, month_name, month_num, total
            FROM (SELECT level, month_name, month_num(month_name) AS month_num, count(1) AS total
                  FROM {view} GROUP BY 1, 2)
            ORDER BY position
            """
        )
    finally:
        spark.catalog.dropTempView(view)


def daily_errors(lines: DataFrame) -> DataFrame:
    """Valid lines and errors of each calendar day, and the error share of the week up to it.

    Columns: day, lines, errors (levels ERROR and FATAL), week_error_share (null
    when the day and the six before it have no lines). Days without lines between
    the first and the last are included. Each day hands its counts on to the six
    days after it, so no window runs over the whole calendar.
    """
    valid = classified_lines(lines).where(F.col("reason").isNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("dt.instant") / 86400).cast("int"))
    counts = written(
        valid.groupBy(day.alias("day")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("level").isin("ERROR", "FATAL")).alias("errors")
        ),
        "daily-lines",
    )
    passed_on = counts.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(6)))).withColumn("day", F.date_add("day", F.col("ago")))
    own = F.col("ago") == 0
    weeks = passed_on.groupBy("day").agg(
        *[F.coalesce(F.sum(F.when(own, F.col(c))), F.lit(0)).alias(c) for c in ("lines", "errors")],
        (F.sum("errors") / F.sum("lines")).alias("week_error_share"),
    )
    calendar = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(weeks, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "errors")], "week_error_share"
    )


def report_total(parsed: DataFrame) -> DataFrame:
    """One row: groups = number of (level, month) groups, total = their line count."""
    return monthly_counts(parsed).agg(
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
    )


# Reference SQL (DuckDB dialect).

_CLEAN_LINES = r"""
clean AS (
  SELECT value, received_at, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM server_logs),
kept AS (
  SELECT *, contains(line, ',') AS has_comma FROM clean
  WHERE line <> '' AND NOT starts_with(line, 'level,datetime')),
split AS (
  SELECT *, CASE WHEN has_comma THEN split_part(line, ',', 1) END AS level,
         CASE WHEN has_comma THEN substr(line, strpos(line, ',') + 1) END AS dt
  FROM kept),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(dt, '^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$')
            THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM split),
valid AS (
  SELECT *, month(ts) AS month_num, monthname(ts) AS month_name FROM parsed WHERE ts IS NOT NULL)
"""

LOG_LEVEL_COUNTS_SQL = f"""
WITH {_CLEAN_LINES}
SELECT level, CAST(count(*) AS BIGINT) AS lines FROM split WHERE has_comma GROUP BY level
"""

LOG_GROUP_PROFILE_SQL = f"""
WITH {_CLEAN_LINES}, g AS (
  SELECT level, CAST(count(*) AS BIGINT) AS lines FROM split WHERE has_comma GROUP BY level)
SELECT level, lines, CAST((SELECT count(*) FROM g) AS BIGINT) AS n_levels FROM g
"""

LOG_BAD_LINES_SQL = f"""
WITH {_CLEAN_LINES}
SELECT value, received_at,
       CASE WHEN NOT has_comma THEN 'no_comma' ELSE 'bad_datetime' END AS reason
FROM parsed WHERE ts IS NULL
"""

LOG_LINES_PARSED_SQL = f"""
WITH {_CLEAN_LINES}
SELECT level, CAST(ts AS TIMESTAMPTZ) AS event_time, month_name, CAST(month_num AS INTEGER) AS month_num,
       strftime(ts, '%Y') || ' ' || month_name || ' ' || strftime(ts, '%d') AS day_label,
       received_at
FROM valid
"""

LOG_MONTHLY_REPORT_SQL = f"""
WITH {_CLEAN_LINES}, g AS (
  SELECT level, month_name, CAST(month_num AS INTEGER) AS month_num, CAST(count(*) AS BIGINT) AS total
  FROM valid GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY level, month_num) AS INTEGER) AS position,
       level, month_name, month_num, total
FROM g
"""

LOG_MONTHLY_REPORT_CALENDAR_SQL = f"""
WITH {_CLEAN_LINES}, g AS (
  SELECT level, month_name, month_num, CAST(count(*) AS BIGINT) AS total FROM valid GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY month_num, level) AS INTEGER) AS position,
       level || ':' || month_name AS label, total
FROM g ORDER BY month_num, level LIMIT 100
"""

_MONTH_COLUMNS = ",\n".join(
    f"       CAST(count(*) FILTER (WHERE month_num = {i + 1}) AS BIGINT) AS {m.lower()}"
    for i, m in enumerate(MONTH_NAMES)
)

LOG_MONTHLY_PIVOT_FILLED_SQL = f"""
WITH {_CLEAN_LINES}
SELECT level,
{_MONTH_COLUMNS}
FROM valid GROUP BY level
"""

LOG_LEVEL_MONTH_GRID_SQL = f"""
WITH {_CLEAN_LINES},
levels AS (SELECT DISTINCT level FROM valid),
months AS (SELECT CAST(m AS INTEGER) AS month_num FROM range(1, 13) t(m)),
counts AS (SELECT level, month_num, count(*) AS n FROM valid GROUP BY ALL)
SELECT l.level, m.month_num, monthname(make_date(2000, m.month_num, 1)) AS month_name,
       CAST(coalesce(c.n, 0) AS BIGINT) AS total
FROM levels l CROSS JOIN months m LEFT JOIN counts c ON c.level = l.level AND c.month_num = m.month_num
"""

LOG_LATEST_PER_LEVEL_SQL = f"""
WITH {_CLEAN_LINES}
SELECT level, CAST(max(ts) AS TIMESTAMPTZ) AS latest,
       arg_max(dt, epoch_us(ts) * 32
         + (CASE WHEN length(string_split_regex(dt, '[- :]')[2]) = 2 THEN 16 ELSE 0 END)
         + (CASE WHEN length(string_split_regex(dt, '[- :]')[3]) = 2 THEN 8 ELSE 0 END)
         + (CASE WHEN length(string_split_regex(dt, '[- :]')[4]) = 2 THEN 4 ELSE 0 END)
         + (CASE WHEN length(string_split_regex(dt, '[- :]')[5]) = 2 THEN 2 ELSE 0 END)
         + (CASE WHEN length(string_split_regex(dt, '[- :]')[6]) = 2 THEN 1 ELSE 0 END)) AS latest_text
FROM valid GROUP BY level
"""

LOG_MONTHLY_REPORT_SQL_SQL = f"""
WITH {_CLEAN_LINES}, g AS (
  SELECT level, month_name, CAST(month_num AS INTEGER) AS month_num, CAST(count(*) AS BIGINT) AS total
  FROM valid GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY month_num, level) AS INTEGER) AS position,
       level, month_name, month_num, total
FROM g
"""

LOG_REPORT_TOTAL_SQL = f"""
WITH {_CLEAN_LINES}, g AS (SELECT level, month_name, count(*) AS n FROM valid GROUP BY ALL)
SELECT CAST(count(*) AS BIGINT) AS groups, CAST(coalesce(sum(n), 0) AS BIGINT) AS total FROM g
"""
