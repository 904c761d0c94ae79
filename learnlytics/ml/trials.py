"""Free-trial conversion: a depth-3 decision tree against a depth-3 random forest."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.rules import country_group
from learnlytics.ml.evaluation import accuracies
from learnlytics.ml.features import assembler, frequency_indexers
from learnlytics.ml.report import ModelRun
from learnlytics.operators.sampling import split_frames

FEATURES = ["country_group_index", "rebill_period", "chapter_access_count", "seconds_watched"]


def conversion_rows(trials: DataFrame) -> DataFrame:
    """Trials with country_group and label (1 when payments_made >= 1, null as 0)."""
    return trials.withColumn("country_group", country_group(F.col("country"))).withColumn(
        "label", F.when(F.col("payments_made") >= 1, 1.0).otherwise(0.0)
    )


def trial_conversion(trials: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> ModelRun:
    """Fit both models on 80% of trials and score the other 20%.

    Features: the frequency index of the country group (not one-hot),
    rebill_period, chapter_access_count, seconds_watched. The group index is
    fitted over all trials, the models over the fitting part only. Both use
    Gini impurity and depth 3; the forest has 20 trees. Predictions:
    trial_id, label, tree_prediction, forest_prediction.
    """
    rows = conversion_rows(trials)
    indexer = frequency_indexers(["country_group"], handle_invalid="keep")[0].fit(rows)
    data = assembler(FEATURES).transform(indexer.transform(rows))
    fit_part, test_part = split_frames(data, ["trial_id"], test_fraction, seed)
    fit_part = fit_part.cache()
    try:
        tree = DecisionTreeClassifier(maxDepth=3, impurity="gini", seed=seed).fit(fit_part)
        forest = RandomForestClassifier(
            numTrees=20, maxDepth=3, impurity="gini", seed=seed
        ).fit(fit_part)
    finally:
        fit_part.unpersist()
    scored = forest.transform(
        tree.transform(test_part).withColumnRenamed("prediction", "tree_prediction")
        .drop("rawPrediction", "probability")
    ).withColumnRenamed("prediction", "forest_prediction")
    predictions = scored.select(
        "trial_id",
        F.col("label").cast("int").alias("label"),
        F.col("tree_prediction").cast("int").alias("tree_prediction"),
        F.col("forest_prediction").cast("int").alias("forest_prediction"),
    )
    scores = accuracies(predictions, "label", ["tree_prediction", "forest_prediction"])
    labels = list(indexer.labels)
    index_map = IndexToString(inputCol="i", outputCol="country_group", labels=labels)
    groups = index_map.transform(
        trials.sparkSession.createDataFrame([(float(i),) for i in range(len(labels))], "i double")
    )
    return ModelRun(
        predictions=predictions,
        metrics={
            "tree_accuracy": scores["tree_prediction"],
            "forest_accuracy": scores["forest_prediction"],
            "majority_share": scores["majority_share"],
        },
        extra={
            "tree_rules": tree.toDebugString,
            "group_index": {r["country_group"]: r["i"] for r in groups.collect()},
        },
        model=(indexer, tree, forest),
    )
