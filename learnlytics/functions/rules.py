"""Business rules of the platform as column expressions and SQL functions.

Each rule is a plain Spark expression, so it runs in generated JVM code. The
same rules are also registered as session SQL functions (``CREATE TEMPORARY
FUNCTION ... RETURN``), which SQL text and ``F.call_function`` can call by
name without a Python round trip.

Null handling: a rule with a null argument returns null.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Completion thresholds and the points they earn; comparisons are strict.
COMPLETION_TIERS = [(0.9, 10), (0.5, 4), (0.25, 2)]

# Country codes kept as their own group.
COUNTRY_OWN_GROUPS = ["GB", "US", "IN", "UNKNOWN"]

# European country codes folded into the EUROPE group.
EUROPE_CODES = [
    "AT", "BE", "BG", "CH", "CY", "CZ", "DE", "DK", "EE", "EL", "ES", "EU",
    "FI", "FR", "HR", "HU", "IE", "IS", "IT", "LI", "LT", "LU", "LV", "MT",
    "NL", "NO", "PL", "PT", "RO", "SE", "SI", "SK",
]


def completion_points(completion: Column) -> Column:
    """Points for a completion share: above 0.9 gives 10, above 0.5 gives 4,
    above 0.25 gives 2, anything else 0 (so exactly 0.9 gives 4)."""
    expr = None
    for threshold, points in COMPLETION_TIERS:
        cond = completion > F.lit(threshold)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(0)).cast("bigint")


def top_grade(grade: Column) -> Column:
    """True when the grade is exactly ``A+``."""
    return grade == F.lit("A+")


def passed(grade: Column) -> Column:
    """True when the grade starts with an upper-case A, B or C."""
    return F.substring(grade, 1, 1).isin("A", "B", "C")


def subject_passed(grade: Column, subject: Column) -> Column:
    """Biology needs a grade starting with A; other subjects follow ``passed``."""
    return (
        F.when(grade.isNull() | subject.isNull(), F.lit(None).cast("boolean"))
        .when(subject == F.lit("Biology"), grade.startswith("A"))
        .otherwise(passed(grade))
    )


def country_group(country: Column) -> Column:
    """Fold a country code into GB, US, IN, UNKNOWN, EUROPE or OTHER.

    Matching is exact on the stored text; null, lower-case codes and anything
    unlisted fall into OTHER.
    """
    return (
        F.when(country.isin(*COUNTRY_OWN_GROUPS), country)
        .when(country.isin(*EUROPE_CODES), F.lit("EUROPE"))
        .otherwise(F.lit("OTHER"))
    )


def _sql_list(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


RULE_FUNCTIONS_SQL = [
    "CREATE OR REPLACE TEMPORARY FUNCTION top_grade(grade STRING) RETURNS BOOLEAN "
    "RETURN grade = 'A+'",
    "CREATE OR REPLACE TEMPORARY FUNCTION passed(grade STRING) RETURNS BOOLEAN "
    "RETURN substring(grade, 1, 1) IN ('A', 'B', 'C')",
    "CREATE OR REPLACE TEMPORARY FUNCTION subject_passed(grade STRING, subject STRING) "
    "RETURNS BOOLEAN RETURN CASE WHEN grade IS NULL OR subject IS NULL THEN NULL "
    "WHEN subject = 'Biology' THEN startswith(grade, 'A') "
    "ELSE substring(grade, 1, 1) IN ('A', 'B', 'C') END",
    "CREATE OR REPLACE TEMPORARY FUNCTION country_group(country STRING) RETURNS STRING "
    f"RETURN CASE WHEN country IN ({_sql_list(COUNTRY_OWN_GROUPS)}) THEN country "
    f"WHEN country IN ({_sql_list(EUROPE_CODES)}) THEN 'EUROPE' ELSE 'OTHER' END",
    "CREATE OR REPLACE TEMPORARY FUNCTION month_num(month_name STRING) RETURNS INT "
    "RETURN CASE WHEN array_position(array('January', 'February', 'March', 'April', "
    "'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December'), "
    "month_name) > 0 THEN CAST(array_position(array('January', 'February', 'March', "
    "'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', "
    "'December'), month_name) AS INT) END",
]


def register_rule_functions(spark: SparkSession) -> None:
    """Register the rules as temporary SQL functions of the session."""
    for statement in RULE_FUNCTIONS_SQL:
        spark.sql(statement)
