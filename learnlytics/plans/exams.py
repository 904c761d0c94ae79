"""Exam-result reports: filters, per-subject and per-year statistics, grade rules.

Input: ``student_id, subject, year, score, grade``. Filters are plain column
predicates, so they are pushed into the Parquet scan. Every aggregate groups by
subject and/or year -- a handful of keys -- with map-side partial aggregation,
so each shuffle moves a few rows per task whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.rules import passed, subject_passed, top_grade

EXAM_COLUMNS = ["student_id", "subject", "year", "score", "grade"]


def top_grade_counts(exams: DataFrame) -> DataFrame:
    """A+ results per subject (exact text match); subjects without any are left out."""
    return (
        exams.where(top_grade(F.col("grade")))
        .groupBy("subject")
        .agg(F.count(F.lit(1)).alias("top_results"))
    )


def students_per_year(exams: DataFrame) -> DataFrame:
    """Exact distinct students per exam year."""
    return exams.groupBy("year").agg(F.count_distinct("student_id").alias("students"))


def students_per_year_approx(exams: DataFrame, relative_error: float = 0.0125) -> DataFrame:
    """Sketch-based distinct students per year, never above the year's row count."""
    return exams.groupBy("year").agg(
        F.least(
            F.approx_count_distinct("student_id", relative_error), F.count(F.lit(1))
        )
        .cast("bigint")
        .alias("students_estimate")
    )


def score_range(exams: DataFrame) -> DataFrame:
    """Highest and lowest non-null score per subject (null subject kept as a group)."""
    return exams.groupBy("subject").agg(
        F.max("score").cast("int").alias("max_score"),
        F.min("score").cast("int").alias("min_score"),
    )


def subject_year_stats(exams: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of scores per (subject, year), to 2 decimals.

    Both are rounded half away from zero from their exact values: the mean from
    the exact integer sum and count, the deviation by checking the candidate
    against the exact integer moments (n, sum, sum of squares) in 38-digit
    decimals, so a value lying exactly on a rounding tie is never misrounded
    by floating-point error.
    """
    moments = (
        exams.where(F.col("score").isNotNull())
        .groupBy("subject", "year")
        .agg(
            F.count("score").alias("n"),
            F.sum(F.col("score").cast("bigint")).alias("s"),
            F.sum(F.col("score").cast("bigint") * F.col("score").cast("bigint")).alias("q"),
        )
    )
    dec = "DECIMAL(38,0)"
    v = f"(CAST(n AS {dec}) * CAST(q AS {dec}) - CAST(s AS {dec}) * CAST(s AS {dec}))"
    d = f"(CAST(n AS {dec}) * CAST(n - 1 AS {dec}))"
    r0 = f"CAST(floor(sqrt(try_divide(CAST({v} AS DOUBLE), CAST({d} AS DOUBLE))) * 100 + 0.5) AS BIGINT)"
    avg_expr = "sign(s) * ((200 * abs(s) + n) div (2 * n)) / 100.0"
    return moments.selectExpr(
        "subject",
        "year",
        "n",
        f"CAST({avg_expr} AS DOUBLE) AS avg_score",
        f"{v} AS v",
        f"{d} AS d",
        f"{r0} AS r0",
    ).selectExpr(
        "subject",
        "year",
        "CAST(n AS BIGINT) AS results",
        "avg_score",
        "CASE WHEN n < 2 THEN NULL "
        "WHEN 40000 * v >= (2 * r0 + 1) * (2 * r0 + 1) * d THEN (r0 + 1) / 100.0 "
        "WHEN r0 > 0 AND 40000 * v < (2 * r0 - 1) * (2 * r0 - 1) * d THEN (r0 - 1) / 100.0 "
        "ELSE r0 / 100.0 END AS std_score",
    ).withColumn("std_score", F.col("std_score").cast("double"))


def math_over_70(exams: DataFrame) -> DataFrame:
    """Math results (exact subject text) with a score above 70."""
    return exams.where((F.col("subject") == "Math") & (F.col("score") > 70)).select(*EXAM_COLUMNS)


def modern_art_2007(exams: DataFrame) -> DataFrame:
    """Modern Art results of 2007."""
    return exams.where((F.col("subject") == "Modern Art") & (F.col("year") == 2007)).select(
        *EXAM_COLUMNS
    )


def math_after_2010(exams: DataFrame) -> DataFrame:
    """Math results from years after 2010."""
    return exams.where((F.col("subject") == "Math") & (F.col("year") > 2010)).select(
        *EXAM_COLUMNS
    )


def pass_flags(exams: DataFrame) -> DataFrame:
    """Per result: top_grade, passed and subject_passed (null when an argument is null)."""
    grade, subject = F.col("grade"), F.col("subject")
    return exams.select(
        "student_id",
        "subject",
        "year",
        "grade",
        top_grade(grade).alias("top_grade"),
        passed(grade).alias("passed"),
        subject_passed(grade, subject).alias("subject_passed"),
    )


def pass_rates(exams: DataFrame) -> DataFrame:
    """Per (subject, year): graded results and the share passing each rule.

    Columns: subject, year, graded (results with a grade), passed and
    subject_passed (counts under the general and the subject's own rule),
    pass_rate and subject_pass_rate (shares of graded results). Rows with a
    null grade are not graded and count nowhere.
    """
    grade, subject = F.col("grade"), F.col("subject")
    graded = exams.where(grade.isNotNull())
    return (
        graded.groupBy("subject", "year")
        .agg(
            F.count(F.lit(1)).alias("graded"),
            F.count_if(passed(grade)).alias("passed"),
            F.count_if(subject_passed(grade, subject)).alias("subject_passed"),
        )
        .withColumn("pass_rate", F.col("passed") / F.col("graded"))
        .withColumn("subject_pass_rate", F.col("subject_passed") / F.col("graded"))
    )


def score_quantiles(exams: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of scores per subject.

    Quantile sketches merge map-side; each returned value is a score that
    occurs, within ``1 / accuracy`` of the target rank.
    """
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (
        exams.where(F.col("score").isNotNull())
        .groupBy("subject")
        .agg(q.alias("q"))
        .select(
            "subject",
            F.col("q")[0].cast("int").alias("median_score"),
            F.col("q")[1].cast("int").alias("p90_score"),
        )
    )


def resit_gains(results: DataFrame) -> DataFrame:
    """How results change when students sit a subject again: subject, resits, improved, mean_gain, best_gain.

    The fields of ``results`` may be text, as read from CSV files. The best score
    of a year is a student's result; each is compared with that of the nearest
    earlier year with one. A student has a handful of years per subject, so the
    windows stay small.
    """
    fields = results.select(
        F.col("student_id").cast("long"), "subject", F.col("year").cast("int").alias("year"), F.col("score").cast("int").alias("score")
    ).where("score is not null")
    best = fields.groupBy("student_id", "subject", "year").agg(F.max("score").alias("score"))
    before = F.lag("score").over(Window.partitionBy("student_id", "subject").orderBy("year"))
    gains = best.select("subject", (F.col("score") - before).alias("gain")).where("gain is not null")
    return gains.groupBy("subject").agg(
        F.count(F.lit(1)).alias("resits"),
        F.count_if(F.col("gain") > 0).alias("improved"),
        F.avg("gain").alias("mean_gain"),
        F.max("gain").alias("best_gain"),
    )


# Reference SQL (DuckDB dialect).

EXAM_TOP_GRADE_COUNTS_SQL = """
SELECT subject, CAST(count(*) AS BIGINT) AS top_results
FROM exam_results WHERE grade = 'A+' GROUP BY subject
"""

EXAM_STUDENTS_PER_YEAR_SQL = """
SELECT year, CAST(count(DISTINCT student_id) AS BIGINT) AS students
FROM exam_results GROUP BY year
"""

EXAM_SCORE_RANGE_SQL = """
SELECT subject, CAST(max(score) AS INTEGER) AS max_score, CAST(min(score) AS INTEGER) AS min_score
FROM exam_results GROUP BY subject
"""

EXAM_SUBJECT_YEAR_STATS_SQL = """
SELECT subject, year, CAST(count(score) AS BIGINT) AS results,
       CAST(round(CAST(sum(score) AS DECIMAL(38, 12)) / count(score), 2) AS DOUBLE) AS avg_score,
       round(stddev_samp(score), 2) AS std_score
FROM exam_results WHERE score IS NOT NULL GROUP BY subject, year
"""

EXAM_MATH_OVER_70_SQL = """
SELECT student_id, subject, year, score, grade FROM exam_results
WHERE subject = 'Math' AND score > 70
"""

EXAM_MODERN_ART_2007_SQL = """
SELECT student_id, subject, year, score, grade FROM exam_results
WHERE subject = 'Modern Art' AND year = 2007
"""

EXAM_MATH_AFTER_2010_SQL = """
SELECT student_id, subject, year, score, grade FROM exam_results
WHERE subject = 'Math' AND year > 2010
"""

EXAM_PASS_RATES_SQL = """
WITH flags AS (
  SELECT subject, year,
         substring(grade, 1, 1) IN ('A', 'B', 'C') AS p,
         CASE WHEN subject IS NULL THEN NULL
              WHEN subject = 'Biology' THEN starts_with(grade, 'A')
              ELSE substring(grade, 1, 1) IN ('A', 'B', 'C') END AS sp
  FROM exam_results WHERE grade IS NOT NULL)
SELECT subject, year, CAST(count(*) AS BIGINT) AS graded,
       CAST(count(*) FILTER (WHERE p) AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE sp) AS BIGINT) AS subject_passed,
       count(*) FILTER (WHERE p) / count(*) AS pass_rate,
       count(*) FILTER (WHERE sp) / count(*) AS subject_pass_rate
FROM flags GROUP BY subject, year
"""

EXAM_PASS_FLAGS_SQL = """
SELECT student_id, subject, year, grade,
       grade = 'A+' AS top_grade,
       substring(grade, 1, 1) IN ('A', 'B', 'C') AS passed,
       CASE WHEN grade IS NULL OR subject IS NULL THEN NULL
            WHEN subject = 'Biology' THEN starts_with(grade, 'A')
            ELSE substring(grade, 1, 1) IN ('A', 'B', 'C') END AS subject_passed
FROM exam_results
"""
