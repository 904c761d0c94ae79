"""Course recommender: rating deviations and matrix factorisation (ALS).

Ratings are completion percentages per (user, course). A rating is expected to be
the mean of all, plus how the course and then the user deviate from it. Each
deviation is drawn to zero by ``SHRINK`` ratings, since most users have few. ALS
is fitted to what is left, in units of ``SCALE``. The session's checkpoint folder
lets it cut its lineage, so a lost executor does not replay the factorisation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.ml.report import ModelRun
from learnlytics.operators.sampling import split_frames
from learnlytics.sources.workspace import shared_dir, written

SHRINK = 10
SCALE = 100.0
#: Courses whose factors are sent to the tasks at a time, and users scored against them at a time.
COURSE_BLOCK = 50_000
USER_SLICE = 256


@dataclass
class Recommender:
    """The factors with the mean and the deviations they were fitted beside."""

    als: ALSModel
    mean: float
    courses: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Adds ``prediction`` to pairs of a fitted ``user`` and ``item``; other pairs are dropped."""
        found = self.als.transform(pairs).join(self.courses, "item").join(self.users, "user")
        rest = F.col("prediction").cast("double") * SCALE
        return found.withColumn("prediction", F.lit(self.mean) + F.col("course_shift") + F.col("user_shift") + rest)


def als_id(column: str) -> Column:
    """The id as the 32-bit integer that ALS needs; an id out of range fails the job."""
    fits = F.col(column).between(-(2**31), 2**31 - 1) | F.col(column).isNull()
    return F.when(fits, F.col(column)).otherwise(F.raise_error(F.lit(f"{column} does not fit 32 bits"))).cast("int")


def fit_recommender(
    ratings: DataFrame,
    seed: int = 42,
    test_fraction: float = 0.1,
    rank: int = 10,
    reg_param: float = 0.1,
    max_iter: int = 10,
) -> tuple[Recommender, DataFrame, DataFrame]:
    """Fit to the fitting part; return (model, fit part, test part)."""
    shared_dir(ratings.sparkSession)
    data = ratings.select(
        als_id("user_id").alias("user"), als_id("course_id").alias("item"), F.col("rating").cast("float").alias("rating")
    )
    fit_part, test_part = split_frames(data, ["user", "item"], test_fraction, seed)
    mean = fit_part.agg(F.avg("rating")).first()[0] or 0.0

    def shifts(rows: DataFrame, key: str, name: str) -> DataFrame:
        drawn = F.sum("rest") / (F.count(F.lit(1)) + SHRINK)
        return written(rows.groupBy(key).agg(drawn.alias(name)), name)

    rest = fit_part.withColumn("rest", F.col("rating").cast("double") - F.lit(mean))
    courses = shifts(rest, "item", "course_shift")
    rest = rest.join(courses, "item").withColumn("rest", F.col("rest") - F.col("course_shift"))
    users = shifts(rest, "user", "user_shift")
    rest = rest.join(users, "user").select(
        "user", "item", ((F.col("rest") - F.col("user_shift")) / SCALE).cast("float").alias("rest")
    )
    als = ALS(
        rank=rank,
        regParam=reg_param,
        maxIter=max_iter,
        userCol="user",
        itemCol="item",
        ratingCol="rest",
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=10,
    )
    return Recommender(als.fit(rest), mean, courses, users), fit_part, test_part


def _course_blocks(model: Recommender) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Course ids, ascending, with their factors and shift as rows, a bounded block at a time."""
    rows = model.als.itemFactors.withColumnRenamed("id", "item").join(model.courses, "item").orderBy("item")
    ids: list[int] = []
    factors: list[list[float]] = []
    for item, features, shift in rows.select("item", "features", "course_shift").toLocalIterator():
        ids.append(item)
        factors.append([*features, shift / SCALE])
        if len(ids) == COURSE_BLOCK:
            yield np.array(ids, np.int64), np.array(factors, np.float32)
            ids, factors = [], []
    if ids:
        yield np.array(ids, np.int64), np.array(factors, np.float32)


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` best scores of each row and their ids; ties go to the smaller id."""
    n = min(n, scores.shape[1])
    least = np.partition(scores, -n, axis=1)[:, -n]
    row, column = np.nonzero(scores >= least[:, None])
    ids = np.broadcast_to(ids, scores.shape)[row, column]
    order = np.lexsort((ids, -scores[row, column], row))
    first = np.searchsorted(row[order], np.arange(len(scores)))
    chosen = order[first[:, None] + np.arange(n)]
    return scores[row[chosen], column[chosen]], ids[chosen]


def top_courses(model: Recommender, n: int, users: DataFrame | None = None) -> DataFrame:
    """Top ``n`` courses for each fitted user (or each of ``users`` the model knows).

    Columns: user_id, rank, course_id, predicted_rating. Course factors reach the
    tasks in blocks; every user carries the best courses so far from one block to
    the next, so no table of user and course pairs is formed, however long the
    catalogue is.
    """
    spark = model.als.itemFactors.sparkSession
    known = model.als.userFactors.withColumnRenamed("id", "user").join(model.users, "user")
    if users is not None:
        known = known.join(users.select("user").distinct(), "user", "left_semi")
    none = F.array().cast("array<long>"), F.array().cast("array<float>")
    columns = "user int, user_shift double, features array<float>, courses array<long>, scores array<float>"
    best = known.select("user", "user_shift", "features", none[0].alias("courses"), none[1].alias("scores"))
    for block in _course_blocks(model):
        sent = spark.sparkContext.broadcast(block)

        def score(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, factors = sent.value
            for batch in batches:
                for start in range(0, batch.num_rows, USER_SLICE):
                    part = batch.slice(start, USER_SLICE)
                    own, size = np.ones((part.num_rows, factors.shape[1]), np.float32), part.num_rows
                    own[:, :-1] = part["features"].flatten().to_numpy().reshape(size, -1)
                    scores, found = _best(own @ factors.T, ids, n)
                    scores = np.hstack([part["scores"].flatten().to_numpy().reshape(size, -1), scores])
                    found = np.hstack([part["courses"].flatten().to_numpy().reshape(size, -1), found])
                    order = np.lexsort((found, -scores))[:, :n]
                    ends = pa.array(np.arange(size + 1, dtype=np.int32) * order.shape[1])
                    lists = [
                        pa.ListArray.from_arrays(ends, pa.array(np.take_along_axis(x, order, axis=1).ravel()))
                        for x in (found, scores)
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [part["user"], part["user_shift"], part["features"], *lists],
                        ["user", "user_shift", "features", "courses", "scores"],
                    )

        best = best.mapInArrow(score, columns)
    ranked = best.select("user", "user_shift", F.posexplode(F.arrays_zip("courses", "scores")).alias("place", "found"))
    rating = F.lit(model.mean) + F.col("user_shift") + F.col("found.scores").cast("double") * SCALE
    return ranked.select(
        F.col("user").cast("bigint").alias("user_id"),
        (F.col("place") + 1).cast("int").alias("rank"),
        F.col("found.courses").alias("course_id"),
        rating.cast("float").alias("predicted_rating"),
    )


def _test_metrics(model: Recommender, fit_part: DataFrame, test_part: DataFrame) -> dict:
    """RMSE on test pairs whose user and course were fitted, beside the fit-mean baseline.

    Two aggregates: the fitting mean, then both errors in one pass over the
    scored test pairs.
    """
    mean = fit_part.agg(F.avg("rating")).first()[0]
    scored = model.predict(test_part)
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    base = F.col("rating").cast("double") - F.lit(mean if mean is not None else 0.0)
    row = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"), F.sum(base * base).alias("sse_mean")
    ).first()
    n = row["n"]
    return {
        "test_pairs_scored": int(n),
        "test_rmse": (row["sse"] / n) ** 0.5 if n else None,
        "test_mean_baseline_rmse": (row["sse_mean"] / n) ** 0.5 if n else None,
    }


def recommend_courses(
    ratings: DataFrame, n: int = 5, seed: int = 42, model_path: str | None = None
) -> ModelRun:
    """Top ``n`` courses for every fitted user, beside whether the user has viewed each.

    Predictions: user_id, rank, course_id, predicted_rating, seen. Already
    viewed courses may be recommended; ``seen`` flags them, from one join of
    the (at most n per user) recommendations with the ratings.
    """
    ratings = written(ratings, "ratings")
    model, fit_part, test_part = fit_recommender(ratings, seed=seed)
    metrics = _test_metrics(model, fit_part, test_part)
    recs = top_courses(model, n)
    viewed = ratings.select("user_id", "course_id", F.lit(True).alias("seen"))
    out = recs.join(viewed, ["user_id", "course_id"], "left").select(
        "user_id", "rank", "course_id", "predicted_rating",
        F.coalesce(F.col("seen"), F.lit(False)).alias("seen"),
    )
    if model_path:
        model.als.write().save(model_path)
    return ModelRun(
        predictions=out,
        metrics=metrics,
        params={"rank": 10, "regParam": 0.1, "maxIter": 10},
        model=model.als,
        saved_to=model_path,
    )


def recommend_for_active_users(
    ratings: DataFrame, views: DataFrame, since, n: int = 5, seed: int = 42
) -> ModelRun:
    """Top ``n`` courses for users with a view at or after ``since`` (an aware datetime).

    Users unknown to the fitted model get no rows. Predictions: user_id, rank,
    course_id, predicted_rating.
    """
    ratings = written(ratings, "ratings")
    model, fit_part, test_part = fit_recommender(ratings, seed=seed)
    metrics = _test_metrics(model, fit_part, test_part)
    users = (
        views.where(F.col("user_id").isNotNull() & (F.col("viewed_at") >= F.lit(since)))
        .select(als_id("user_id").alias("user"))
        .distinct()
    )
    recs = top_courses(model, n, users)
    return ModelRun(predictions=recs, metrics=metrics, model=model.als)
