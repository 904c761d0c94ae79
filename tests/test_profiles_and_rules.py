"""House profiling, trial rules and subscriber preparation: SQL oracles and edge cases."""

from __future__ import annotations

import pytest

from learnlytics import catalog
from learnlytics.ml import gym, subscribers
from learnlytics.plans import houses, trials
from learnlytics.operators.profiling import correlation_matrix
from tests.oracle import assert_same_rows

ORACLES = [
    ("house_profile", houses.HOUSE_PROFILE_SQL),
    ("house_price_correlations", houses.HOUSE_PRICE_CORRELATIONS_SQL),
    ("house_correlation_matrix", houses.HOUSE_CORRELATION_MATRIX_SQL),
    ("trial_country_groups", trials.TRIAL_COUNTRY_GROUPS_SQL),
    ("trial_country_group_index", trials.TRIAL_COUNTRY_GROUP_INDEX_SQL),
    ("trial_watch_totals", trials.TRIAL_WATCH_TOTALS_SQL),
    ("subscriber_training_rows", subscribers.SUBSCRIBER_TRAINING_ROWS_SQL),
    ("subscriber_country_index", subscribers.SUBSCRIBER_COUNTRY_INDEX_SQL),
    ("subscriber_feature_vectors", subscribers.SUBSCRIBER_FEATURE_VECTORS_SQL),
    ("gym_gender_encoding", gym.GYM_GENDER_ENCODING_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_oracles(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(catalog, name)(spark, data_dir), sql, data_dir)


def test_correlation_nulls_and_constants(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0, None), (2.0, 4.1, 5.0, 1.0), (3.0, 5.9, 5.0, None), (4.0, None, 5.0, None)],
        "a double, b double, c double, d double",
    )
    got = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert got[("a", "a")] == 1.0
    assert got[("a", "b")] == got[("b", "a")] and 0.99 < got[("a", "b")] <= 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "d")] is None


def test_country_groups_exact(spark):
    df = spark.createDataFrame(
        [(1, "GB"), (2, "gb"), (3, "GR"), (4, None), (5, "DE"), (6, "UNKNOWN"), (7, "EL"), (8, " US")],
        "trial_id bigint, country string",
    )
    got = {r.trial_id: r.country_group for r in trials.trial_country_groups(df).collect()}
    assert got == {1: "GB", 2: "OTHER", 3: "OTHER", 4: "OTHER", 5: "EUROPE", 6: "UNKNOWN",
                   7: "EUROPE", 8: "OTHER"}


def test_watch_totals_small(spark):
    df = spark.createDataFrame(
        [(1, "GB", 1, 0, 1, None), (2, "GB", 1, 0, 2, 1), (3, "US", 12, 0, 3, 0)],
        "trial_id bigint, country string, rebill_period int, chapter_access_count int, "
        "seconds_watched int, payments_made int",
    )
    (r,) = trials.watch_totals(df).collect()
    assert (r.trials, r.seconds_total, r.paying_trials) == (3, 6, 1)
    assert abs(r.sqrt_total - 4.146264) < 1e-6


def test_gender_encoding_small(spark):
    df = spark.createDataFrame(
        [(1, "M", 23, 180, 88, 55), (5, "F", 24, 180, 78, 52), (6, "M", 25, 171, 89, 60),
         (7, "F", 18, 179, 80, 54), (8, "M", 30, 175, 70, 40), (9, None, 30, 175, 70, 40)],
        "competitor_id bigint, gender string, age int, height int, weight int, no_of_reps int",
    )
    got = {r.competitor_id: (r.gender_index, list(r.gender_vector)) for r in gym.gender_encoding(df).collect()}
    assert got[1] == (0.0, [1.0]) and got[5] == (1.0, [0.0]) and 9 not in got
