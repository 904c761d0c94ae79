"""Free-trial reports: country groups, their frequency index, and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.rules import COUNTRY_OWN_GROUPS, EUROPE_CODES, country_group
from learnlytics.operators.ranking import small_position


def trial_country_groups(trials: DataFrame) -> DataFrame:
    """trial_id, country, country_group for every trial."""
    return trials.select("trial_id", "country", country_group(F.col("country")).alias("country_group"))


def country_group_index(trials: DataFrame) -> DataFrame:
    """country_group, trials, group_index: groups by frequency, ties by name, from 0.0.

    There are at most six groups, so numbering them in one window is free.
    """
    counts = trial_country_groups(trials).groupBy("country_group").agg(
        F.count(F.lit(1)).alias("trials")
    )
    ranked = small_position(counts, [F.col("trials").desc(), F.col("country_group").asc()], "pos")
    return ranked.select(
        "country_group", "trials", (F.col("pos") - 1).cast("double").alias("group_index")
    )


def watch_totals(trials: DataFrame) -> DataFrame:
    """One row: trials, seconds_total, sqrt_total, paying_trials.

    seconds_total is gathered by the same aggregate, in the same pass, that
    counts the trials.
    """
    return trials.agg(
        F.count(F.lit(1)).alias("trials"),
        F.coalesce(F.sum("seconds_watched"), F.lit(0)).cast("bigint").alias("seconds_total"),
        F.sum(F.sqrt(F.col("seconds_watched").cast("double"))).alias("sqrt_total"),
        F.count_if(F.col("payments_made") >= 1).cast("bigint").alias("paying_trials"),
    )


# Reference SQL (DuckDB dialect).

_GROUP_SQL = (
    "CASE WHEN country IN ({own}) THEN country WHEN country IN ({eu}) THEN 'EUROPE' "
    "ELSE 'OTHER' END"
).format(
    own=", ".join(f"'{c}'" for c in COUNTRY_OWN_GROUPS),
    eu=", ".join(f"'{c}'" for c in EUROPE_CODES),
)

TRIAL_COUNTRY_GROUPS_SQL = f"""
SELECT trial_id, country, {_GROUP_SQL} AS country_group FROM free_trials
"""

TRIAL_COUNTRY_GROUP_INDEX_SQL = f"""
WITH g AS (SELECT {_GROUP_SQL} AS country_group, count(*) AS trials FROM free_trials GROUP BY 1)
SELECT country_group, CAST(trials AS BIGINT) AS trials,
       CAST(row_number() OVER (ORDER BY trials DESC, country_group) - 1 AS DOUBLE) AS group_index
FROM g
"""

TRIAL_WATCH_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trials,
       CAST(coalesce(sum(seconds_watched), 0) AS BIGINT) AS seconds_total,
       sum(sqrt(seconds_watched::DOUBLE)) AS sqrt_total,
       CAST(count(*) FILTER (WHERE payments_made >= 1) AS BIGINT) AS paying_trials
FROM free_trials
"""
