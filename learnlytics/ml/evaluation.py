"""Model metrics as aggregates over prediction tables.

Every metric is one aggregate over the (label, prediction) rows, so scoring a
model costs one pass over its predictions and never collects them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(
    predictions: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    baseline: float | None = None,
) -> dict:
    """R2, RMSE and the label mean from one aggregate.

    With ``baseline`` (a constant prediction such as the fitting mean), the
    same pass also gives ``baseline_rmse``.
    """
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("mean"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.var_pop(y).alias("var"),
    ]
    if baseline is not None:
        b = y - F.lit(float(baseline))
        aggs.append(F.sum(b * b).alias("sse_base"))
    (row,) = predictions.agg(*aggs).collect()
    n = row["n"]
    if not n:
        return {"rows": 0, "r2": None, "rmse": None, "mean": None}
    sst = row["var"] * n
    out = {
        "rows": int(n),
        "r2": 1.0 - row["sse"] / sst if sst else None,
        "rmse": (row["sse"] / n) ** 0.5,
        "mean": row["mean"],
    }
    if baseline is not None:
        out["baseline_rmse"] = (row["sse_base"] / n) ** 0.5
    return out


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Share of rows whose prediction equals the label."""
    return accuracies(predictions, label, [prediction])[prediction]


def accuracies(predictions: DataFrame, label: str, prediction_cols: list[str]) -> dict:
    """Accuracy of several prediction columns, plus ``majority_share``, from one aggregate.

    ``majority_share`` is the share of the most frequent of two label values
    (0/1), the accuracy of always predicting that class.
    """
    y = F.col(label).cast("double")
    aggs = [
        F.avg((F.col(c).cast("double") == y).cast("double")).alias(c) for c in prediction_cols
    ] + [F.avg(y).alias("__positive")]
    (row,) = predictions.agg(*aggs).collect()
    out = {c: row[c] for c in prediction_cols}
    pos = row["__positive"]
    out["majority_share"] = None if pos is None else max(pos, 1 - pos)
    return out


def confusion_counts(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """label, prediction, rows: counts of each pair that occurs."""
    return predictions.groupBy(
        F.col(label).cast("int").alias("label"), F.col(prediction).cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))


def label_rates(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """label, tpr, fpr for each label value present, that value taken as positive.

    tpr: share of rows with that label predicted as it; fpr: share of rows with
    another label predicted as it (null when no row has another label). Built
    from the confusion counts, a table of at most four rows.
    """
    cm = confusion_counts(predictions, label, prediction)
    per_label = cm.groupBy("label").agg(
        F.sum("rows").alias("n_label"),
        F.sum(F.when(F.col("prediction") == F.col("label"), F.col("rows")).otherwise(0)).alias("hits"),
    )
    predicted_as = cm.groupBy(F.col("prediction").alias("label")).agg(
        F.sum("rows").alias("n_predicted")
    )
    return (
        per_label.join(predicted_as, "label", "left")
        .withColumn("n_all", F.sum("n_label").over(Window.partitionBy()))
        .select(
            "label",
            (F.col("hits") / F.col("n_label")).cast("double").alias("tpr"),
            F.try_divide(
                F.coalesce(F.col("n_predicted"), F.lit(0)) - F.col("hits"),
                F.col("n_all") - F.col("n_label"),
            ).cast("double").alias("fpr"),
        )
    )
