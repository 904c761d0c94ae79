"""House-price model: tuned linear regression on size, rooms, grade, condition and zipcode."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.ml.evaluation import regression_metrics
from learnlytics.ml.features import assembler, frequency_indexers, one_hot
from learnlytics.ml.report import ModelRun
from learnlytics.ml.tuning import tuned_pipeline
from learnlytics.operators.sampling import split_frames

CATEGORIES = ["condition", "grade", "zipcode"]
NUMERIC = ["bedrooms", "bathrooms", "sqft_living", "above_share", "floors", "grade"]


def price_model(
    houses: DataFrame,
    seed: int = 0,
    test_fraction: float = 0.2,
    model_path: str | None = None,
) -> ModelRun:
    """Tuned linear regression of price; predictions for the held-out sales.

    Features: bedrooms, bathrooms, sqft_living, sqft_above / sqft_living,
    floors, grade, then one-hot condition, grade and zipcode (indexed by
    frequency). Sales are split 80/20 on a hash of (id, date, seed); encoders
    are fitted on the fitting part only and keep an extra slot for categories
    seen only in the test part. The search covers regParam {0.01, 0.1, 0.5} x
    elasticNetParam {0, 0.5, 1} on an 80/20 validation split, by R2.
    Predictions: id, date, price, prediction.
    """
    data = houses.withColumn(
        "above_share",
        F.coalesce(F.try_divide(F.col("sqft_above").cast("double"), F.col("sqft_living")), F.lit(0.0)),
    ).withColumn("label", F.col("price").cast("double"))
    for c in CATEGORIES:
        data = data.withColumn(f"{c}_text", F.col(c).cast("string"))
    fit_part, test_part = split_frames(data, ["id", "date"], test_fraction, seed)
    fit_part = fit_part.cache()
    texts = [f"{c}_text" for c in CATEGORIES]
    lr = LinearRegression(solver="l-bfgs", maxIter=200, tol=1e-8)
    encoders = frequency_indexers(texts, handle_invalid="keep") + [
        one_hot([f"{t}_index" for t in texts]),
        assembler(NUMERIC + [f"{t}_index_code" for t in texts]),
    ]
    try:
        model, params = tuned_pipeline(
            encoders, lr, RegressionEvaluator(metricName="r2"), ([0.01, 0.1, 0.5], [0.0, 0.5, 1.0]), fit_part, ["id", "date"], 0.8, seed
        )
        fit_metrics = regression_metrics(model.transform(fit_part))
    finally:
        fit_part.unpersist()
    test_scored = model.transform(test_part)
    best = model.stages[-1]
    test_metrics = regression_metrics(test_scored, baseline=fit_metrics["mean"])
    metrics = {
        "fit": fit_metrics,
        "test": test_metrics,
        "test_baseline_rmse": test_metrics.get("baseline_rmse"),
    }
    if model_path:
        model.write().save(model_path)
    return ModelRun(
        predictions=test_scored.select("id", "date", "price", "prediction"),
        metrics=metrics,
        params=params,
        coefficients=[float(c) for c in best.coefficients],
        intercept=float(best.intercept),
        model=model,
        saved_to=model_path,
    )
