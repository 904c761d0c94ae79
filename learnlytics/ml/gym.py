"""Gym competitor models: repetitions regression, gender encoding, k-means sweep."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.ml.evaluation import regression_metrics
from learnlytics.ml.features import as_array, assembler, frequency_indexers, one_hot
from learnlytics.ml.report import ModelRun

BODY = ["age", "height", "weight"]


def reps_regression(gym: DataFrame) -> ModelRun:
    """Ordinary least squares of no_of_reps on age, height and weight, with intercept.

    No regularisation and no split. The normal-equation solver needs one pass
    to build the small Gram matrix, then solves it on the driver.
    Predictions: competitor_id, no_of_reps, prediction.
    """
    rows = gym.where(F.col("age").isNotNull() & F.col("height").isNotNull() & F.col("weight").isNotNull())
    data = assembler(BODY).transform(rows).withColumn("label", F.col("no_of_reps").cast("double"))
    lr = LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True)
    model = lr.fit(data)
    scored = model.transform(data)
    predictions = scored.select("competitor_id", "no_of_reps", "prediction")
    return ModelRun(
        predictions=predictions,
        metrics=regression_metrics(scored),
        coefficients=[float(c) for c in model.coefficients],
        intercept=float(model.intercept),
        extra={"features": BODY},
        model=model,
    )


def gender_encoding(gym: DataFrame) -> DataFrame:
    """competitor_id, gender, gender_index, gender_vector (last category dropped).

    Genders are indexed by frequency, ties by text; stored text is used as is,
    so ``m`` and ``M`` are different categories. Null genders are left out.
    """
    rows = gym.where(F.col("gender").isNotNull())
    stages = frequency_indexers(["gender"]) + [one_hot(["gender_index"])]
    encoded = Pipeline(stages=stages).fit(rows).transform(rows)
    return encoded.select(
        "competitor_id",
        "gender",
        F.col("gender_index").cast("double").alias("gender_index"),
        as_array("gender_index_code").alias("gender_vector"),
    )


def squared_error(assigned: DataFrame, centres: list) -> float:
    """Sum of squared distances of the ``features`` of ``assigned`` to the centres of their clusters."""
    listed = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    steps = F.zip_with(vector_to_array("features"), listed[F.col("prediction")], lambda x, c: (x - c) * (x - c))
    distance = F.aggregate(steps, F.lit(0.0), lambda total, x: total + x)
    return float(assigned.agg(F.sum(distance)).first()[0])


def cluster_sweep(
    gym: DataFrame,
    ks: Iterable[int] = range(2, 9),
    max_iter: int = 20,
    seed: int = 7,
    parallelism: int = 4,
) -> ModelRun:
    """k-means for each k, reporting sizes, squared error and silhouette.

    Features (unscaled): one-hot gender, age, height, weight, no_of_reps; rows
    with null gender, height or weight are left out. The feature table is
    cached once and released after the sweep; the fits for different k are
    independent and run ``parallelism`` at a time as concurrent Spark jobs. The result is one row per k:
    k, n_rows, sizes (descending), sse, silhouette.
    """
    rows = gym.where(F.col("gender").isNotNull() & F.col("height").isNotNull() & F.col("weight").isNotNull())
    prep = Pipeline(
        stages=frequency_indexers(["gender"])
        + [one_hot(["gender_index"]), assembler(["gender_index_code", "age", "height", "weight", "no_of_reps"])]
    ).fit(rows)
    features = prep.transform(rows).select("competitor_id", "features").cache()
    evaluator = ClusteringEvaluator(distanceMeasure="squaredEuclidean")

    def fit_one(k: int) -> tuple:
        model = KMeans(k=k, maxIter=max_iter, seed=seed, distanceMeasure="euclidean").fit(features)
        summary = model.summary
        silhouette = evaluator.evaluate(summary.predictions)
        sizes = sorted((int(s) for s in summary.clusterSizes), reverse=True)
        centres = [c.tolist() for c in model.clusterCenters()]
        return (int(k), sizes, squared_error(summary.predictions, centres), float(silhouette), centres)

    try:
        n_rows = features.count()
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            fitted = list(pool.map(fit_one, list(ks)))
    finally:
        features.unpersist()
    per_k = [(k, int(n_rows), sizes, sse, sil) for k, sizes, sse, sil, _ in fitted]
    table = gym.sparkSession.createDataFrame(
        per_k, "k int, n_rows bigint, sizes array<bigint>, sse double, silhouette double"
    )
    return ModelRun(predictions=table, extra={"per_k": per_k, "centres": [{"sse": f[2], "centres": f[4]} for f in fitted]})


GYM_GENDER_ENCODING_SQL = """
WITH g AS (SELECT gender, count(*) AS n FROM gym_competitors WHERE gender IS NOT NULL GROUP BY gender),
idx AS (SELECT gender, row_number() OVER (ORDER BY n DESC, gender) - 1 AS i,
               count(*) OVER () AS k FROM g)
SELECT c.competitor_id, c.gender, CAST(idx.i AS DOUBLE) AS gender_index,
       list_transform(range(idx.k - 1), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END::DOUBLE)
         AS gender_vector
FROM gym_competitors c JOIN idx ON c.gender = idx.gender
"""
