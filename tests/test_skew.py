"""Skewed inputs: one user holds a third of all views. Results are checked against
brute-force pandas computations over the same rows."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from learnlytics.plans import courses
from learnlytics.sources.tables import CHAPTER_VIEWS, CHAPTERS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    chapters = [(c, c % 7) for c in range(60)] + [(3, 3), (3, 3)]  # chapter 3 listed three times
    rows = []
    for _ in range(3000):
        user = 777 if rng.random() < 0.34 else rng.randrange(1, 200)
        chapter = rng.randrange(0, 64)  # 60..63 are unknown chapters
        rows.append((user, chapter, T0))
    rows += [(None, 5, T0), (9, None, T0), (777, 3, T0), (777, 3, T0)]
    views = spark.createDataFrame(rows, CHAPTER_VIEWS).repartition(6)
    cats = spark.createDataFrame(chapters, CHAPTERS)
    return views, cats, pd.DataFrame(rows, columns=["user_id", "chapter_id", "t"]), pd.DataFrame(
        chapters, columns=["chapter_id", "course_id"]
    )


def _brute_completion(v: pd.DataFrame, c: pd.DataFrame) -> dict:
    pairs = v.dropna(subset=["user_id", "chapter_id"])[["user_id", "chapter_id"]].drop_duplicates()
    seen = pairs.merge(c, on="chapter_id").groupby(["user_id", "course_id"]).size()
    total = c.groupby("course_id").size()
    out = {}
    for (u, course), n in seen.items():
        ratio = n / total[course]
        pts = 10 if ratio > 0.9 else 4 if ratio > 0.5 else 2 if ratio > 0.25 else 0
        out[(int(u), int(course))] = (int(n), int(total[course]), pts)
    return out


def test_completion_under_skew(skewed):
    views, cats, v, c = skewed
    got = {
        (r.user_id, r.course_id): (r.chapters_seen, r.chapters_total, r.points)
        for r in courses.course_completion(views, cats).collect()
    }
    assert got == _brute_completion(v, c)


def test_views_per_user_under_skew(skewed):
    views, _, v, _ = skewed
    got = [(r.rank, r.user_id, r.views) for r in courses.views_per_user(views).collect()]
    counts = v.dropna(subset=["user_id"]).groupby("user_id").size().reset_index(name="n")
    counts = counts.sort_values(["n", "user_id"], ascending=[False, True])
    expected = [(i + 1, int(u), int(n)) for i, (u, n) in enumerate(zip(counts.user_id, counts.n))]
    assert sorted(got) == expected


def test_chapter_lists_under_skew(skewed):
    views, _, v, _ = skewed
    got = {r.user_id: list(r.chapters) for r in courses.user_chapter_lists(views).collect()}
    both = v.dropna(subset=["user_id", "chapter_id"])
    expected = {int(u): sorted(int(x) for x in g.chapter_id) for u, g in both.groupby("user_id")}
    assert got == expected
