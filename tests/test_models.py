"""Model jobs: planted-signal and recomputation checks at sf0.01."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlytics import catalog
from learnlytics.ml import evaluation, gym, subscribers
from learnlytics.ml import houses as ml_houses
from learnlytics.ml import trials as ml_trials
from learnlytics.sources.tables import read_table
from tests.oracle import assert_same_rows


def test_reps_regression_matches_normal_equations(spark, sf001):
    table = read_table(spark, sf001, "gym_competitors")
    run = gym.reps_regression(table)
    rows = table.dropna(subset=["age", "height", "weight"]).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[["age", "height", "weight"]].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(x, rows["no_of_reps"].to_numpy(float), rcond=None)
    assert np.allclose(beta[1:], run.coefficients, rtol=1e-6, atol=1e-6)
    assert abs(beta[0] - run.intercept) < 1e-4
    assert run.metrics["r2"] >= 0.6
    assert run.predictions.count() == len(rows)


def test_cluster_sweep_laws(spark, sf001):
    run = gym.cluster_sweep(read_table(spark, sf001, "gym_competitors"))
    rows = sorted(run.predictions.collect(), key=lambda r: r.k)
    assert [r.k for r in rows] == list(range(2, 9))
    for r in rows:
        assert sum(r.sizes) == r.n_rows and list(r.sizes) == sorted(r.sizes, reverse=True)
        assert -1 <= r.silhouette <= 1
    assert rows[-1].sse < rows[0].sse


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_cluster_error_belongs_to_the_final_centres(spark, data_root, folder):
    table = read_table(spark, f"{data_root}/{folder}", "gym_competitors").dropna(subset=["gender", "height", "weight"])
    rows = table.toPandas()
    kinds = rows["gender"].value_counts().index.tolist()
    points = np.column_stack(
        [*[(rows["gender"] == g).to_numpy(float) for g in kinds[:-1]], rows[["age", "height", "weight", "no_of_reps"]].to_numpy(float)]
    )
    for r in gym.cluster_sweep(table).extra["centres"]:
        nearest = ((points[:, None, :] - np.array(r["centres"])[None]) ** 2).sum(axis=2).min(axis=1)
        assert abs(nearest.sum() - r["sse"]) <= 1e-6 * r["sse"]


def test_price_model_quality(spark, sf001):
    run = ml_houses.price_model(read_table(spark, sf001, "house_sales"))
    test = run.metrics["test"]
    assert test["r2"] >= 0.7
    assert test["rmse"] < run.metrics["test_baseline_rmse"]
    assert set(run.params) == {"regParam", "elasticNetParam"}
    assert run.predictions.columns == ["id", "date", "price", "prediction"]


def test_views_forecast_quality(spark, sf001):
    run = subscribers.views_forecast(read_table(spark, sf001, "subscriber_months"))
    assert run.metrics["test"]["r2"] >= 0.5


def test_churn_model_beats_majority(spark, sf001):
    run = subscribers.churn_model(read_table(spark, sf001, "subscriber_months"))
    assert run.metrics["test_accuracy"] > run.metrics["majority_share"]
    cm = {(r.label, r.prediction): r.rows for r in evaluation.confusion_counts(run.predictions).collect()}
    total = sum(cm.values())
    diag = sum(v for (a, b), v in cm.items() if a == b)
    assert abs(diag / total - run.metrics["test_accuracy"]) < 1e-9
    rates = {r.label: (r.tpr, r.fpr) for r in evaluation.label_rates(run.predictions).collect()}
    if 0 in rates and 1 in rates:
        assert abs(rates[0][0] - (1 - rates[1][1])) < 1e-9


def _rank_quality(rows):
    """Share of pairs of label 1 and 0 in which label 1 has the higher score, ties counting half."""
    scores = {y: np.array([s for label, s in rows if label == y]) for y in (0, 1)}
    higher = scores[1][:, None] - scores[0][None]
    return ((higher > 0) + 0.5 * (higher == 0)).mean()


def test_watchlist_ranks_the_latest_month(spark, sf001, scratch):
    table = read_table(spark, sf001, "subscriber_months")
    run = subscribers.churn_watchlist(table, f"{scratch}/model")
    rows = subscribers.model_rows(table)
    latest = rows.agg(F.max("observation_date")).first()[0]
    now = rows.where(F.col("observation_date") == F.lit(latest))
    found = run.predictions.orderBy("rank").collect()
    assert run.metrics == {"fitted_rows": rows.count() - len(found), "scored_rows": len(found)}
    assert [r.rank for r in found] == list(range(1, now.count() + 1))
    assert [(r.probability, -r.subscriber_id) for r in found] == sorted(((r.probability, -r.subscriber_id) for r in found), reverse=True)
    labels = {r.subscriber_id: r.churn_label for r in now.collect()}
    assert _rank_quality([(labels[r.subscriber_id], r.probability) for r in found]) >= 0.8
    # What the latest month brings next must not matter.
    hidden = table.withColumn("next_month_views", F.when(F.col("observation_date") < F.lit(latest), F.col("next_month_views")))
    again = subscribers.churn_watchlist(hidden, f"{scratch}/again").predictions
    assert [r.subscriber_id for r in again.orderBy("rank").collect()] == [r.subscriber_id for r in found]


def test_tuning_does_not_depend_on_partitions(spark, sf001):
    table = read_table(spark, sf001, "subscriber_months")
    one = subscribers.churn_model(table)
    two = subscribers.churn_model(table.repartition(7))
    assert one.params == two.params and np.allclose(one.coefficients, two.coefficients, atol=1e-4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_equals_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(catalog.subscriber_retention(spark, data_dir), subscribers.SUBSCRIBER_RETENTION_SQL, data_dir)


def test_split_is_reproducible_and_near_tenth(spark, sf001):
    a = catalog.subscriber_split(spark, sf001)
    b = catalog.subscriber_split(spark, sf001).repartition(7)
    diff = a.exceptAll(b).count() + b.exceptAll(a).count()
    assert diff == 0
    share = a.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.1) < 0.03


def test_trial_conversion_accuracy(spark, sf001):
    run = ml_trials.trial_conversion(read_table(spark, sf001, "free_trials"))
    assert run.metrics["tree_accuracy"] >= 0.8 and run.metrics["forest_accuracy"] >= 0.8
    assert "If (feature" in run.extra["tree_rules"]
    assert set(run.extra["group_index"]) <= {"GB", "US", "IN", "UNKNOWN", "EUROPE", "OTHER"}


def test_recommendations(spark, sf001):
    recs = catalog.course_recommendations(spark, sf001)
    rows = recs.collect()
    assert rows and all(1 <= r.rank <= 5 for r in rows)
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append((r.rank, r.predicted_rating))
    for items in per_user.values():
        items.sort()
        assert [k for k, _ in items] == list(range(1, len(items) + 1))
        scores = [s for _, s in items]
        assert scores == sorted(scores, reverse=True)


def test_recommend_for_active_users_only(spark, sf001):
    got = catalog.recommend_for_users(spark, sf001)
    views = read_table(spark, sf001, "chapter_views")
    active = views.where(F.col("viewed_at") >= F.lit(catalog.ACTIVE_SINCE)).select("user_id").distinct()
    assert got.select("user_id").distinct().join(active, "user_id", "left_anti").count() == 0


def test_top_courses_match_a_full_scoring(spark, sf0001):
    from learnlytics.ml import recommend
    from learnlytics.plans import courses

    ratings = courses.course_ratings(
        read_table(spark, sf0001, "chapter_views"), read_table(spark, sf0001, "chapters")
    )
    model, _, _ = recommend.fit_recommender(ratings)
    shift = {r.item: r.course_shift for r in model.courses.collect()}
    items = {r.id: np.array(r.features) for r in model.als.itemFactors.collect()}
    own = {r.user: r.user_shift for r in model.users.collect()}
    got = {}
    for block in (recommend.COURSE_BLOCK, 7):
        recommend.COURSE_BLOCK, before = block, recommend.COURSE_BLOCK
        got[block] = {(r.user_id, r.rank): r.predicted_rating for r in recommend.top_courses(model, 5).collect()}
        recommend.COURSE_BLOCK = before
    for r in model.als.userFactors.collect():
        full = sorted((model.mean + own[r.id] + shift[i] + 100 * v @ np.array(r.features) for i, v in items.items()), reverse=True)
        for k, value in enumerate(full[:5], 1):
            assert all(abs(found[r.id, k] - value) < 0.01 for found in got.values())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recommender_beats_mean_rating(spark, data_root, folder):
    from learnlytics.ml import recommend
    from learnlytics.plans import courses

    data_dir = f"{data_root}/{folder}"
    ratings = courses.course_ratings(
        read_table(spark, data_dir, "chapter_views"), read_table(spark, data_dir, "chapters")
    )
    run = recommend.recommend_courses(ratings)
    assert run.metrics["test_pairs_scored"] > 0
    assert run.metrics["test_rmse"] < run.metrics["test_mean_baseline_rmse"]
    viewed = ratings.select("user_id", "course_id").distinct()
    seen = run.predictions.where("seen")
    assert seen.join(viewed, ["user_id", "course_id"], "left_anti").count() == 0
    assert run.predictions.where("not seen").join(viewed, ["user_id", "course_id"], "left_semi").count() == 0


def test_unseen_category_is_still_encoded(spark):
    from pyspark.ml import Pipeline

    from learnlytics.ml.features import as_array, frequency_indexers, one_hot

    fit = spark.createDataFrame([("a",), ("a",), ("b",)], "zip string")
    later = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "zip string")
    model = Pipeline(stages=frequency_indexers(["zip"], handle_invalid="keep") + [one_hot(["zip_index"])]).fit(fit)
    got = {r.zip: list(r.code) for r in model.transform(later).select("zip", as_array("zip_index_code").alias("code")).collect()}
    assert got == {"a": [1.0, 0.0], "b": [0.0, 1.0], "z": [0.0, 0.0], None: [0.0, 0.0]}
