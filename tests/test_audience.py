"""Reports across courses: SQL oracles, and counts that do not depend on how items are cut into blocks."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from learnlytics import catalog
from learnlytics.operators.cooccurrence import shared_groups
from learnlytics.plans import audience
from learnlytics.sources.tables import CHAPTER_VIEWS, CHAPTERS
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "name,sql",
    [
        ("related_courses", audience.RELATED_COURSES_SQL),
        ("next_courses", audience.NEXT_COURSES_SQL),
        ("course_dropoff", audience.COURSE_DROPOFF_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_oracles(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(catalog, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("width", [3, 7, 512])
def test_shared_groups_equal_plain_counts(spark, width):
    rng = random.Random(width)
    # One group holds every item, as a heavy user holds every course.
    groups = {g: rng.sample(range(100, 140), rng.randint(1, 12)) for g in range(300)} | {777: range(100, 140)}
    expected = Counter((a, b) for items in groups.values() for a in items for b in items)
    members = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "user long, course long").repartition(5)
    got = shared_groups(members, "user", "course", width).collect()
    assert {(r.a, r.b): r.shared for r in got} == expected and len(got) == len(expected)
    assert shared_groups(members.limit(0), "user", "course", width).count() == 0


def test_dropoff_of_a_small_course(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    views = [(1, 11), (1, 13), (1, 11), (2, 12), (3, 11), (None, 12), (4, None), (5, 99)]
    views = spark.createDataFrame([(u, c, at) for u, c in views], CHAPTER_VIEWS)
    chapters = spark.createDataFrame([(c, 7) for c in (14, 13, 12, 11, 11)], CHAPTERS)
    rows = audience.course_dropoff(views, chapters).orderBy("position").collect()
    assert [(r.chapter_id, r.position, r.viewers, r.stopped_here) for r in rows] == [(11, 1, 2, 1), (12, 2, 1, 1), (13, 3, 1, 1), (14, 4, 0, 0)]


def test_dropoff_of_odd_rows(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    views = spark.createDataFrame([(u, c, at) for u, c in [(1, 7), (1, 8), (2, 7), (2, 7), (7, 21), (None, 7), (3, None), (None, None)]], CHAPTER_VIEWS)
    # Chapters 7 and 8 name no course; course 7 and user 7 have the id of a chapter.
    chapters = spark.createDataFrame([(7, None), (8, None), (8, None), (21, 7), (22, 7)], "chapter_id long, course_id long")
    counts = lambda v, c: sorted((r.chapter_id, r.course_id, r.position, r.viewers, r.stopped_here) for r in audience.course_dropoff(v, c).collect())
    assert counts(views, chapters) == [(7, None, 1, 2, 1), (8, None, 2, 1, 1), (21, 7, 1, 1, 1), (22, 7, 2, 0, 0)]
    assert counts(views.limit(0), chapters) == [(7, None, 1, 0, 0), (8, None, 2, 0, 0), (21, 7, 1, 0, 0), (22, 7, 2, 0, 0)]
    assert counts(views, chapters.limit(0)) == []
