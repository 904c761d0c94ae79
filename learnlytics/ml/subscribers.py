"""Subscriber models: next-month views forecast and churn classifier.

Both learn from active subscriber months (``is_cancelled`` false; true and null
are dropped) with zero-filled counts. Rows are split 90/10 on a hash of the
row identity (subscriber_id, observation_date) and a seed, so the parts do not
depend on partitioning. Categorical columns are indexed by frequency with a
final slot for null and unseen values, one-hot encoded with the last slot
dropped, and assembled after the numeric columns.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import Evaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.ml.evaluation import accuracies, regression_metrics
from learnlytics.ml.features import as_array, assembler, frequency_indexers, one_hot
from learnlytics.ml.report import ModelRun
from learnlytics.ml.tuning import tuned_pipeline
from learnlytics.operators.ranking import global_position, small_position
from learnlytics.operators.sampling import split_frames, split_label

KEY = ["subscriber_id", "observation_date"]
NUMERIC = ["first_sub", "age", "all_time_views", "last_month_views"]
CATEGORIES = ["payment_method_type", "country", "rebill_period_in_months"]
REG_PARAMS = [0.01, 0.1, 0.3, 0.5, 0.7, 1.0]
ELASTIC_NET = [0.0, 0.5, 1.0]


def active_months(subs: DataFrame) -> DataFrame:
    """Subscriber months not cancelled (null cancellation flags are dropped too)."""
    return subs.where(F.col("is_cancelled") == F.lit(False))


def training_rows(subs: DataFrame) -> DataFrame:
    """Active months with zero-filled counts and both labels.

    views_label: next_month_views, null as 0. churn_label: 1 when next month's
    views are null or not positive, else 0. age keeps its nulls.
    """
    nxt = F.col("next_month_views")
    return active_months(subs).select(
        "subscriber_id",
        "observation_date",
        "payment_method_type",
        "country",
        "rebill_period_in_months",
        F.coalesce(F.col("first_sub"), F.lit(0)).cast("int").alias("first_sub"),
        "age",
        F.coalesce(F.col("all_time_views"), F.lit(0)).cast("int").alias("all_time_views"),
        F.coalesce(F.col("last_month_views"), F.lit(0)).cast("int").alias("last_month_views"),
        F.coalesce(nxt, F.lit(0)).cast("int").alias("views_label"),
        F.when(nxt.isNull() | (nxt <= 0), 1).otherwise(0).cast("int").alias("churn_label"),
    )


def split_parts(subs: DataFrame, test_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """subscriber_id, observation_date, split ('fit' or 'test') for every active month."""
    return split_label(active_months(subs).select(*KEY), KEY, test_fraction, seed)


def country_index(subs: DataFrame) -> DataFrame:
    """country, rows, country_index: non-null codes by frequency, ties by code, from 0.0.

    The code list is bounded by the set of countries, so one window numbers it.
    """
    counts = (
        subs.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    ranked = small_position(counts, [F.col("rows").desc(), F.col("country").asc()], "pos")
    return ranked.select("country", "rows", (F.col("pos") - 1).cast("double").alias("country_index"))


def model_rows(subs: DataFrame) -> DataFrame:
    """Training rows with a known age and the category columns as text."""
    rows = training_rows(subs).where(F.col("age").isNotNull())
    return rows.withColumn("rebill_text", F.col("rebill_period_in_months").cast("string"))


def _encoding_stages():
    texts = ["payment_method_type", "country", "rebill_text"]
    return frequency_indexers(texts, handle_invalid="keep") + [
        one_hot([f"{t}_index" for t in texts]),
        assembler(NUMERIC + [f"{t}_index_code" for t in texts]),
    ]


def feature_vectors(subs: DataFrame) -> DataFrame:
    """subscriber_id, observation_date, features (array<double>) for active months with an age.

    The encoders are fitted on those same rows.
    """
    rows = model_rows(subs)
    encoded = Pipeline(stages=_encoding_stages()).fit(rows).transform(rows)
    return encoded.select(*KEY, as_array("features").alias("features"))


def _tuned(rows: DataFrame, label: str, estimator: Estimator, evaluator: Evaluator, seed: int) -> tuple[PipelineModel, dict]:
    """The best candidate and its parameters, fitted on ``rows``."""
    rows = rows.withColumn("label", F.col(label).cast("double"))
    return tuned_pipeline(_encoding_stages(), estimator, evaluator, (REG_PARAMS, ELASTIC_NET), rows, KEY, 0.9, seed)


def _churn_classifier(rows: DataFrame, seed: int) -> tuple[PipelineModel, dict]:
    logit = LogisticRegression(maxIter=100, family="binomial")
    return _tuned(rows, "churn_label", logit, MulticlassClassificationEvaluator(metricName="accuracy"), seed)


def views_forecast(subs: DataFrame, seed: int = 42, test_fraction: float = 0.1) -> ModelRun:
    """Tuned linear regression of next month's views; predictions on the held-out tenth.

    Predictions: subscriber_id, observation_date, label, prediction.
    """
    lr = LinearRegression(solver="l-bfgs", maxIter=200, tol=1e-8)
    fit_part, test_part = split_frames(model_rows(subs), KEY, test_fraction, seed)
    model, params = _tuned(fit_part, "views_label", lr, RegressionEvaluator(metricName="r2"), seed)
    best = model.stages[-1]
    scored = model.transform(test_part.withColumn("label", F.col("views_label").cast("double")))
    return ModelRun(
        predictions=scored.select(*KEY, F.col("views_label").cast("int").alias("label"), "prediction"),
        metrics={"test": regression_metrics(scored)},
        params=params,
        coefficients=[float(c) for c in best.coefficients],
        intercept=float(best.intercept),
        model=model,
    )


def churn_model(subs: DataFrame, seed: int = 42, test_fraction: float = 0.1) -> ModelRun:
    """Tuned logistic classifier of churn (no views next month); held-out predictions.

    Candidates are ranked by accuracy on the validation split. Predictions:
    subscriber_id, observation_date, label, prediction (0 or 1).
    """
    fit_part, test_part = split_frames(model_rows(subs), KEY, test_fraction, seed)
    model, params = _churn_classifier(fit_part, seed)
    best = model.stages[-1]
    scored = model.transform(test_part)
    predictions = scored.select(
        *KEY,
        F.col("churn_label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
    )
    scores = accuracies(predictions, "label", ["prediction"])
    return ModelRun(
        predictions=predictions,
        metrics={"test_accuracy": scores["prediction"], "majority_share": scores["majority_share"]},
        params=params,
        coefficients=[float(c) for c in best.coefficients],
        intercept=float(best.intercept),
        model=model,
    )


def churn_watchlist(subs: DataFrame, model_path: str, seed: int = 42) -> ModelRun:
    """The subscribers of the latest month by their risk of watching nothing next month.

    The classifier learns from all earlier months. It is saved to ``model_path``,
    and the saved copy gives the scores. Predictions: subscriber_id, rank,
    probability. ``metrics`` has the number of rows fitted and scored.
    """
    rows = model_rows(subs)
    latest = rows.agg(F.max("observation_date")).first()[0]
    past = rows.where(F.col("observation_date") < F.lit(latest))
    fitted = past.count()
    if not fitted:
        raise ValueError("a watchlist needs at least two months of active subscribers")
    model, params = _churn_classifier(past, seed)
    model.write().save(model_path)
    now = rows.where(F.col("observation_date") == F.lit(latest)).drop("views_label", "churn_label")
    scored = PipelineModel.load(model_path).transform(now)
    scored = scored.select("subscriber_id", vector_to_array("probability")[1].alias("probability"))
    ranked = global_position(scored, [F.col("probability").desc(), F.col("subscriber_id").asc()])
    return ModelRun(
        predictions=ranked.select("subscriber_id", "rank", "probability"),
        metrics={"fitted_rows": fitted, "scored_rows": ranked.count()},
        params=params,
        model=model,
        saved_to=model_path,
    )


def retention(subs: DataFrame) -> DataFrame:
    """Share of each monthly cohort active in every month since: cohort_month, months_since, cohort_size, active, retention.

    A subscriber joins the cohort of the first month with an active row. Months in
    which nobody of a cohort is active are included, up to the latest month of all.
    The grid has one row for each two months, however many subscribers there are.
    """
    month = F.trunc("observation_date", "month")
    months = active_months(subs).groupBy("subscriber_id").agg(F.collect_set(month).alias("months"))
    counts = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = counts.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    latest = F.max("month").over(Window.partitionBy())
    cohorts = (
        counts.withColumn("latest", latest)
        .where("month = cohort_month")
        .select(
            F.col("cohort_month").alias("cohort"),
            F.col("active").alias("cohort_size"),
            F.posexplode(F.sequence("cohort_month", "latest", F.expr("interval 1 month"))).alias("months_since", "at"),
        )
    )
    found = cohorts.join(counts, (F.col("cohort") == F.col("cohort_month")) & (F.col("at") == F.col("month")), "left")
    active = F.coalesce("active", F.lit(0))
    return found.select(
        F.col("cohort").alias("cohort_month"), "months_since", "cohort_size", active.cast("long").alias("active"), (active / F.col("cohort_size")).alias("retention")
    )


SUBSCRIBER_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT subscriber_id, date_trunc('month', observation_date)::DATE AS m FROM subscriber_months WHERE is_cancelled = false),
f AS (SELECT subscriber_id, min(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, count(*) AS n FROM f GROUP BY 1),
g AS (
  SELECT c, n, k, (c + to_months(CAST(k AS INTEGER)))::DATE AS m FROM s, range(1200) t(k)
  WHERE c + to_months(CAST(k AS INTEGER)) <= (SELECT max(m) FROM a))
SELECT g.c AS cohort_month, CAST(k AS INTEGER) AS months_since, CAST(n AS BIGINT) AS cohort_size,
       CAST(count(a.subscriber_id) AS BIGINT) AS active, count(a.subscriber_id) / n AS retention
FROM g LEFT JOIN f ON f.c = g.c LEFT JOIN a ON a.subscriber_id = f.subscriber_id AND a.m = g.m
GROUP BY g.c, k, n
"""

SUBSCRIBER_TRAINING_ROWS_SQL = """
SELECT subscriber_id, observation_date, payment_method_type, country, rebill_period_in_months,
       CAST(coalesce(first_sub, 0) AS INTEGER) AS first_sub, age,
       CAST(coalesce(all_time_views, 0) AS INTEGER) AS all_time_views,
       CAST(coalesce(last_month_views, 0) AS INTEGER) AS last_month_views,
       CAST(coalesce(next_month_views, 0) AS INTEGER) AS views_label,
       CAST(CASE WHEN next_month_views IS NULL OR next_month_views <= 0 THEN 1 ELSE 0 END AS INTEGER)
         AS churn_label
FROM subscriber_months WHERE is_cancelled = false
"""

SUBSCRIBER_COUNTRY_INDEX_SQL = """
WITH c AS (SELECT country, count(*) AS rows FROM subscriber_months WHERE country IS NOT NULL GROUP BY country)
SELECT country, CAST(rows AS BIGINT) AS rows,
       CAST(row_number() OVER (ORDER BY rows DESC, country) - 1 AS DOUBLE) AS country_index
FROM c
"""


def _one_hot_sql(col: str) -> str:
    return f"""
{col}_cats AS (
  SELECT v, row_number() OVER (ORDER BY n DESC, v) - 1 AS i, count(*) OVER () AS k
  FROM (SELECT CAST({col} AS VARCHAR) AS v, count(*) AS n FROM kept
        WHERE {col} IS NOT NULL GROUP BY 1))"""


SUBSCRIBER_FEATURE_VECTORS_SQL = f"""
WITH kept AS (
  SELECT * FROM subscriber_months WHERE is_cancelled = false AND age IS NOT NULL),
{_one_hot_sql('payment_method_type')},
{_one_hot_sql('country')},
{_one_hot_sql('rebill_period_in_months')},
sizes AS (
  SELECT (SELECT count(*) FROM payment_method_type_cats) AS kp,
         (SELECT count(*) FROM country_cats) AS kc,
         (SELECT count(*) FROM rebill_period_in_months_cats) AS kr)
SELECT s.subscriber_id, s.observation_date,
  list_concat(
    [CAST(coalesce(s.first_sub, 0) AS DOUBLE), CAST(s.age AS DOUBLE),
     CAST(coalesce(s.all_time_views, 0) AS DOUBLE), CAST(coalesce(s.last_month_views, 0) AS DOUBLE)],
    list_transform(range(sizes.kp), lambda j: CASE WHEN j = p.i THEN 1.0 ELSE 0.0 END::DOUBLE),
    list_transform(range(sizes.kc), lambda j: CASE WHEN j = c.i THEN 1.0 ELSE 0.0 END::DOUBLE),
    list_transform(range(sizes.kr), lambda j: CASE WHEN j = r.i THEN 1.0 ELSE 0.0 END::DOUBLE)
  ) AS features
FROM kept s CROSS JOIN sizes
LEFT JOIN payment_method_type_cats p ON p.v = s.payment_method_type
LEFT JOIN country_cats c ON c.v = s.country
LEFT JOIN rebill_period_in_months_cats r ON r.v = CAST(s.rebill_period_in_months AS VARCHAR)
"""
