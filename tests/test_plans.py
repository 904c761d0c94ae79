"""Plan checks: no Python in batch plans, filters and column pruning reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from learnlytics import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

BATCH_JOBS = [
    "course_completion", "chapter_view_totals", "views_per_user", "user_chapter_lists",
    "course_titles_left", "titled_course_views_right", "course_viewers", "course_viewers_approx",
    "exam_subject_year_stats", "exam_pass_flags", "exam_score_quantiles", "top_keywords",
    "subtitle_token_totals", "log_level_counts", "log_monthly_report_calendar",
    "log_latest_per_level", "house_correlation_matrix", "trial_country_group_index",
    "subscriber_training_rows",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, sf0001, name):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(catalog.exam_math_over_70(spark, sf0001))
    assert "PushedFilters: [IsNotNull(subject), IsNotNull(score), EqualTo(subject,Math), GreaterThan(score,70)]" in plan


def test_only_needed_columns_are_read(spark, sf0001):
    plan = _plan(catalog.course_viewers(spark, sf0001))
    assert "ReadSchema: struct<user_id:bigint,chapter_id:bigint>" in plan
    assert "viewed_at" not in plan


def test_dropoff_goes_through_the_views_once(spark, sf0001):
    plan = _plan(catalog.course_dropoff(spark, sf0001))
    assert plan.count("ReadSchema: struct<user_id:bigint,chapter_id:bigint>") == 1


def test_view_totals_shuffle_by_pairs_only(spark, sf0001):
    plan = _plan(catalog.chapter_view_totals(spark, sf0001))
    assert plan.count("hashpartitioning(") == plan.count("hashpartitioning(user_id") == 1


def test_no_cartesian_products(spark, sf0001):
    for name in ["course_completion", "log_level_month_grid", "house_correlation_matrix", "churn_label_rates"]:
        plan = _plan(getattr(catalog, name)(spark, sf0001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


@pytest.mark.parametrize("name", ["log_latest_per_level", "exam_score_range", "course_viewers", "chapter_view_totals"])
def test_aggregates_are_hash_based(spark, sf0001, name):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    assert "SortAggregate" not in plan, name
