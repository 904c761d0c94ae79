"""Exam reports: rule edge cases and SQL oracles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from learnlytics import catalog
from learnlytics.functions.rules import register_rule_functions
from learnlytics.plans import exams
from learnlytics.sources.tables import EXAM_RESULTS
from tests.oracle import assert_same_rows

ORACLES = [
    ("exam_top_grade_counts", exams.EXAM_TOP_GRADE_COUNTS_SQL),
    ("exam_students_per_year", exams.EXAM_STUDENTS_PER_YEAR_SQL),
    ("exam_score_range", exams.EXAM_SCORE_RANGE_SQL),
    ("exam_subject_year_stats", exams.EXAM_SUBJECT_YEAR_STATS_SQL),
    ("exam_math_over_70", exams.EXAM_MATH_OVER_70_SQL),
    ("exam_modern_art_2007", exams.EXAM_MODERN_ART_2007_SQL),
    ("exam_math_after_2010", exams.EXAM_MATH_AFTER_2010_SQL),
    ("exam_pass_flags", exams.EXAM_PASS_FLAGS_SQL),
    ("exam_pass_rates", exams.EXAM_PASS_RATES_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exam_oracles(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(catalog, name)(spark, data_dir), sql, data_dir)


def test_pass_rules_edge_cases(spark):
    df = spark.createDataFrame(
        [
            (1, "Biology", 2010, 90, "A+"),
            (2, "Biology", 2010, 70, "B"),
            (3, "Math", 2010, 70, "B"),
            (4, "Math", 2010, 90, "a+"),
            (5, "Math", 2010, 90, "A+ "),
            (6, None, 2010, 90, "A"),
            (7, "Math", 2010, None, None),
            (8, "Math", 2010, 10, ""),
        ],
        EXAM_RESULTS,
    )
    got = {r.student_id: (r.top_grade, r.passed, r.subject_passed) for r in exams.pass_flags(df).collect()}
    assert got == {
        1: (True, True, True),
        2: (False, True, False),
        3: (False, True, True),
        4: (False, False, False),
        5: (False, True, True),
        6: (False, True, None),
        7: (None, None, None),
        8: (False, False, False),
    }
    register_rule_functions(spark)
    df.createOrReplaceTempView("exam_cases")
    via_sql = {
        r.student_id: (r.t, r.p, r.s)
        for r in spark.sql(
            "SELECT student_id, top_grade(grade) t, passed(grade) p, "
            "subject_passed(grade, subject) s FROM exam_cases"
        ).collect()
    }
    assert via_sql == got


def test_stats_exact_rounding(spark):
    # Scores 0 and 1 give a mean of exactly 0.5 -> 0.5; scores 1, 2, 2 give
    # 1.6666.. -> 1.67; one score gives a null deviation.
    df = spark.createDataFrame(
        [(1, "A", 2000, 0, "E"), (2, "A", 2000, 1, "E"),
         (1, "B", 2000, 1, "E"), (2, "B", 2000, 2, "E"), (3, "B", 2000, 2, "E"),
         (1, "C", 2000, 5, "E"), (2, "C", 2000, None, "E")],
        EXAM_RESULTS,
    )
    got = {r.subject: (r.results, r.avg_score, r.std_score) for r in exams.subject_year_stats(df).collect()}
    assert got["A"] == (2, 0.5, 0.71)
    assert got["B"] == (3, 1.67, 0.58)
    assert got["C"] == (1, 5.0, None)


def test_approx_students_within_bounds(spark, sf001):
    est = {r.year: r.students_estimate for r in catalog.exam_students_per_year_approx(spark, sf001).collect()}
    exact = {r.year: r.students for r in catalog.exam_students_per_year(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] + 2 for y in exact)


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.subject: r for r in catalog.exam_score_quantiles(spark, sf001).collect()}
    scores = (
        spark.read.parquet(f"{sf001}/exam_results.parquet")
        .where(F.col("score").isNotNull())
        .groupBy("subject").agg(F.sort_array(F.collect_list("score")).alias("s"))
        .collect()
    )
    for row in scores:
        s = list(row.s)
        n = len(s)
        q = got[row.subject]
        for value, target in ((q.median_score, 0.5 * n), (q.p90_score, 0.9 * n)):
            positions = [i for i, v in enumerate(s) if v == value]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1
        assert q.median_score <= q.p90_score


def test_deviation_exactly_on_a_rounding_tie(spark):
    # 63 zeros and one score d give a sample deviation of exactly d / 8:
    # 0.125, 0.375 and 0.625, which round half away from zero to 0.13, 0.38, 0.63.
    rows = []
    for subject, d in (("A", 1), ("B", 3), ("C", 5)):
        rows += [(i, subject, 2000, 0, "E") for i in range(63)] + [(63, subject, 2000, d, "E")]
    got = {
        r.subject: (r.results, r.avg_score, r.std_score)
        for r in exams.subject_year_stats(spark.createDataFrame(rows, EXAM_RESULTS)).collect()
    }
    assert got == {"A": (64, 0.02, 0.13), "B": (64, 0.05, 0.38), "C": (64, 0.08, 0.63)}


def test_resits_compare_with_the_nearest_earlier_year(spark):
    # Results made up for the test, all fields as text.
    rows = [("1", "Art", "2005", "40"), ("1", "Art", "2005", "50"), ("1", "Art", "2009", "45"), ("1", "Art", "2007", None), ("1", "Art", "2010", "70"),
            ("1", "art", "2006", "9"), ("2", "Art", "2005", "60"), ("3", "Law", "2005", "60"), ("3", "Law", "2006", "55")]
    got = exams.resit_gains(spark.createDataFrame(rows, "student_id string, subject string, year string, score string")).collect()
    assert sorted(map(tuple, got)) == [("Art", 2, 1, 10.0, 25), ("Law", 1, 0, -5.0, -5)]
