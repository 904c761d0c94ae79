"""Hyper-parameter search on one validation split."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame

from learnlytics.operators.sampling import split_frames

PARAMS = ("regParam", "elasticNetParam")


def tuned_pipeline(
    encoders: list[Estimator],
    estimator: Estimator,
    evaluator: Evaluator,
    grid: tuple[Sequence[float], Sequence[float]],
    rows: DataFrame,
    key: Sequence[str],
    train_ratio: float,
    seed: int,
    parallelism: int = 8,
) -> tuple[PipelineModel, dict[str, float]]:
    """The pipeline of ``encoders`` and the best ``estimator`` over regParam x elasticNetParam, and its parameters.

    Rows are drawn for validation by a hash of ``key``, so the choice does not
    depend on how they are partitioned. Candidates are fitted ``parallelism`` at a
    time as concurrent Spark jobs; the best is fitted again on all ``rows``.
    """
    encoding = Pipeline(stages=encoders).fit(rows)
    encoded = encoding.transform(rows).select(*key, "features", "label").cache()
    # Not the seed itself: an outer split on the same key may have used it.
    train, validation = split_frames(encoded, key, 1 - train_ratio, seed + 1)
    candidates = ParamGridBuilder()
    for name, values in zip(PARAMS, grid):
        candidates = candidates.addGrid(estimator.getParam(name), list(values))
    candidates = candidates.build()

    def score(params: dict) -> float:
        return evaluator.evaluate(estimator.fit(train, params).transform(validation))

    try:
        with ThreadPool(parallelism) as pool:
            scores = pool.map(inheritable_thread_target(rows.sparkSession)(score), candidates, chunksize=1)
        pick = max if evaluator.isLargerBetter() else min
        best = candidates[scores.index(pick(scores))]
        model = estimator.fit(encoded, best)
    finally:
        encoded.unpersist()
    return PipelineModel([*encoding.stages, model]), {param.name: value for param, value in best.items()}
