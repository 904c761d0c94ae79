"""Course engagement jobs: small hand-worked cases, odd rows and SQL oracles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnlytics import catalog
from learnlytics.plans import courses
from learnlytics.sources.tables import CHAPTER_VIEWS, CHAPTERS, COURSE_TITLES
from tests.oracle import assert_same_rows

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def small(spark):
    views = spark.createDataFrame(
        [
            (14, 96, T0), (14, 97, T0), (13, 96, T0), (13, 96, T0), (13, 96, T0),
            (14, 99, T0), (13, 100, T0),
            (None, 96, T0), (15, None, T0), (16, 5000, T0),
        ],
        CHAPTER_VIEWS,
    )
    chapters = spark.createDataFrame(
        [(96, 1), (97, 1), (98, 1), (99, 2)] + [(c, 3) for c in range(100, 110)], CHAPTERS
    )
    titles = spark.createDataFrame(
        [(1, "How to Java"), (2, "Spring, Boot "), (3, "Straße café"), (4, "No chapters")],
        COURSE_TITLES,
    )
    return views, chapters, titles


def test_completion_points_small(small):
    views, chapters, _ = small
    got = {
        (r.user_id, r.course_id): (r.chapters_seen, r.chapters_total, r.points)
        for r in courses.course_completion(views, chapters).collect()
    }
    assert got == {(14, 1): (2, 3, 4), (13, 1): (1, 3, 2), (14, 2): (1, 1, 10), (13, 3): (1, 10, 0)}


def test_ranking_small(small):
    views, chapters, titles = small
    rows = courses.course_ranking(views, chapters, titles).orderBy("rank").collect()
    assert [(r.rank, r.course_id, r.score) for r in rows] == [(1, 2, 10), (2, 1, 6), (3, 3, 0)]
    assert rows[0].title == "Spring, Boot "


def test_exactly_09_gives_4(spark):
    views = spark.createDataFrame([(1, c, T0) for c in range(9)], CHAPTER_VIEWS)
    chapters = spark.createDataFrame([(c, 7) for c in range(10)], CHAPTERS)
    (row,) = courses.course_completion(views, chapters).collect()
    assert row.completion == 0.9 and row.points == 4


def test_repeated_chapter_rows_count_twice(spark):
    views = spark.createDataFrame([(1, 1, T0), (1, 1, T0)], CHAPTER_VIEWS)
    chapters = spark.createDataFrame([(1, 5), (1, 5), (2, 5)], CHAPTERS)
    (row,) = courses.course_completion(views, chapters).collect()
    assert (row.chapters_seen, row.chapters_total) == (2, 3)


def test_ranking_from_csv_fails_on_bad_id(spark, scratch):
    import os

    os.makedirs(f"{scratch}/views")
    with open(f"{scratch}/views/a.csv", "w") as f:
        f.write("1,96,2026-01-01T00:00:00Z\n")
    with open(f"{scratch}/views/b.csv", "w") as f:
        # A deliberately malformed user id, made up for the test.
        f.write("x2,96,2026-01-01T00:00:00Z\n")
    with open(f"{scratch}/chapters.csv", "w") as f:
        f.write("96,1\n")
    with open(f"{scratch}/titles.csv", "w") as f:
        f.write('1,"Quoted, title"\n')
    with pytest.raises(Exception):
        courses.rank_courses_from_files(
            spark, [f"{scratch}/views/*.csv"], f"{scratch}/chapters.csv",
            f"{scratch}/titles.csv", f"{scratch}/out", fmt="csv",
        ).collect()
    good = courses.rank_courses_from_files(
        spark, [f"{scratch}/views/a.csv"], f"{scratch}/chapters.csv",
        f"{scratch}/titles.csv", f"{scratch}/out2", fmt="csv",
    ).collect()
    assert [(r.rank, r.title, r.score) for r in good] == [(1, "Quoted, title", 10)]


def test_clean_views_quarantine(small, scratch):
    views, chapters, _ = small
    gate = courses.clean_views(views, chapters, f"{scratch}/clean")
    assert gate.valid_rows == 7 and gate.quarantined_rows == 3
    reasons = sorted(r.reason for r in gate.quarantine.collect())
    assert reasons == ["null_chapter_id", "null_user_id", "unknown_chapter"]


def test_dedup_counts_input(small, scratch):
    views, _, _ = small
    pairs, rows = courses.dedup_views(views, f"{scratch}/pairs")
    assert rows == 10
    assert pairs.count() == 6


def test_totals_small(small):
    views, _, _ = small
    (r,) = courses.view_totals(views).collect()
    assert (r.view_rows, r.null_id_rows, r.viewers, r.pairs) == (10, 2, 4, 6)


def test_totals_of_odd_rows(spark):
    # User 3 has views without a chapter only; user 0 and chapter 0 are ids like any other.
    rows = [(1, 5), (1, 5), (1, None), (3, None), (3, None), (None, 5), (None, None), (0, 0)]
    views = spark.createDataFrame([(u, c, T0) for u, c in rows], CHAPTER_VIEWS).repartition(3)
    totals = lambda v: [tuple(r) for r in courses.view_totals(v).collect()]
    assert totals(views) == [(8, 5, 3, 2)]
    assert totals(views.where("user_id is null")) == [(2, 2, 0, 0)]
    assert totals(views.limit(0)) == [(0, 0, 0, 0)]


def test_user_lists_keep_repeats(small):
    views, _, _ = small
    got = {r.user_id: (list(r.chapters), r.n_views) for r in courses.user_chapter_lists(views).collect()}
    assert got[13] == ([96, 96, 96, 100], 4)
    assert 15 not in got


def test_titles_left_and_right(small):
    views, chapters, titles = small
    left = {r.course_id: r.title_upper for r in courses.course_titles_left(chapters, titles).collect()}
    assert left == {1: "HOW TO JAVA", 2: "SPRING, BOOT ", 3: "STRASSE CAFÉ"}
    right = {r.course_id: r.views for r in courses.titled_course_views(views, chapters, titles).collect()}
    assert right == {1: 6, 2: 1, 3: 1, 4: 0}


def test_views_per_user_positions(spark):
    rows = [(u, 1, T0) for u in range(1, 400) for _ in range(u % 7 + 1)]
    views = spark.createDataFrame(rows, CHAPTER_VIEWS).repartition(5)
    got = courses.views_per_user(views).orderBy("rank").collect()
    ranks = [r.rank for r in got]
    assert ranks == list(range(1, len(got) + 1))
    keys = [(-r.views, r.user_id) for r in got]
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("course_completion", courses.COURSE_COMPLETION_SQL),
        ("course_ranking", courses.COURSE_RANKING_SQL),
        ("course_ratings", courses.COURSE_RATINGS_SQL),
        ("course_score_breakdown", courses.COURSE_SCORE_BREAKDOWN_SQL),
        ("chapter_views_clean", courses.CHAPTER_VIEWS_CLEAN_SQL),
        ("chapter_views_dedup", courses.CHAPTER_VIEWS_DEDUP_SQL),
        ("chapter_view_totals", courses.CHAPTER_VIEW_TOTALS_SQL),
        ("views_per_user", courses.VIEWS_PER_USER_SQL),
        ("user_chapter_lists", courses.USER_CHAPTER_LISTS_SQL),
        ("user_chapter_runs", courses.USER_CHAPTER_RUNS_SQL),
        ("course_titles_left", courses.COURSE_TITLES_LEFT_SQL),
        ("titled_course_views_right", courses.TITLED_COURSE_VIEWS_SQL),
        ("course_viewers", courses.COURSE_VIEWERS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_course_oracles(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(catalog, name)(spark, data_dir), sql, data_dir)


def test_viewers_estimate_within_bounds(spark, sf001):
    est = catalog.course_viewers_approx(spark, sf001)
    exact = catalog.course_viewers(spark, sf001)
    joined = exact.join(est, "course_id", "full").collect()
    assert all(r.viewers is not None and r.viewers_estimate is not None for r in joined)
    bad = [r for r in joined if abs(r.viewers_estimate - r.viewers) > 0.05 * r.viewers + 2]
    assert len(bad) <= 0.01 * len(joined)


def test_user_matrix_matches_ratings(spark, sf0001):
    wide = catalog.course_user_matrix(spark, sf0001)
    ratings = catalog.course_ratings(spark, sf0001)
    long = wide.select(
        "user_id",
        F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in wide.columns[1:]]),
            F.array(*[F.col(c) for c in wide.columns[1:]]),
        )),
    ).where(F.col("value").isNotNull())
    expected = ratings.select("user_id", F.concat(F.lit("course_"), F.col("course_id")).alias("key"), F.col("rating").alias("value"))
    assert long.exceptAll(expected).count() == 0 and expected.exceptAll(long).count() == 0


def test_left_join_blank_golden(spark):
    # Courses 4, 6 and 10 have chapters; only 1-6 have titles.
    chapters = spark.createDataFrame([(1, 4), (2, 6), (3, 10), (4, 10)], CHAPTERS)
    titles = spark.createDataFrame(
        [(1, "John"), (2, "Bob"), (3, "Alan"), (4, "Doris"), (5, "Shaw"), (6, "Ava")], COURSE_TITLES
    )
    got = {r.course_id: r.title_upper for r in courses.course_titles_left(chapters, titles).collect()}
    assert got == {4: "DORIS", 6: "AVA", 10: "BLANK"}
