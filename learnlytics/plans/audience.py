"""What viewers do across courses: related courses, the next course, and where viewers stop.

Inputs are the raw view log and the chapter catalogue, as in ``courses.py``. The log
is reduced to distinct (user, chapter) or (user, course) pairs before anything else,
so rewatches cost nothing later and a heavy user is no larger than the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.operators.cooccurrence import shared_groups
from learnlytics.operators.ranking import top_n_per_group
from learnlytics.plans.courses import counted_views, viewed_pairs


def related_courses(views: DataFrame, chapters: DataFrame, n: int = 5) -> DataFrame:
    """For each course, the ``n`` courses whose viewers overlap most with its own.

    Columns: course_id, rank, related_id, shared_viewers, similarity, the last
    being the viewers of both over the viewers of either. Ties go to the smaller id.
    """
    courses = chapters.select("chapter_id", "course_id").distinct()
    viewers = counted_views(views).join(courses, "chapter_id").select("user_id", "course_id").distinct()
    shared = shared_groups(viewers, "user_id", "course_id").checkpoint()
    own = shared.where("a = b")
    pairs = (
        shared.where("a <> b")
        .join(own.select("a", F.col("shared").alias("viewers_a")), "a")
        .join(own.select("b", F.col("shared").alias("viewers_b")), "b")
        .select(
            F.col("a").alias("course_id"),
            F.col("b").alias("related_id"),
            F.col("shared").alias("shared_viewers"),
            (F.col("shared") / (F.col("viewers_a") + F.col("viewers_b") - F.col("shared"))).alias("similarity"),
        )
    )
    top = top_n_per_group(pairs, ["course_id"], [F.col("similarity").desc(), F.col("related_id")], n)
    return top.select("course_id", F.col("rank").cast("int"), "related_id", "shared_viewers", "similarity")


def next_courses(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Which courses the viewers of each course start next: course_id, next_course_id, users, share.

    A user starts a course with the first view of any of its chapters; courses
    started at the same time follow by id. ``share`` is of all who started the course.
    """
    courses = chapters.select("chapter_id", "course_id").distinct()
    starts = (
        counted_views(views)
        .join(courses, "chapter_id")
        .groupBy("user_id", "course_id")
        .agg(F.min("viewed_at").alias("start"))
    )
    following = F.lead("course_id").over(Window.partitionBy("user_id").orderBy("start", "course_id"))
    steps = starts.withColumn("next_course_id", following).groupBy("course_id", "next_course_id").agg(F.count(F.lit(1)).alias("users"))
    # One row per pair of courses: small beside the log.
    started = F.sum("users").over(Window.partitionBy("course_id"))
    return steps.withColumn("share", F.col("users") / started).where("next_course_id is not null")


def course_dropoff(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """How far viewers get in each course: course_id, chapter_id, position, viewers, stopped_here.

    Chapters are taken in order of their id. ``stopped_here`` counts the users who
    viewed no later chapter of the course; a chapter skipped on the way does not matter.
    """
    order = Window.partitionBy("course_id").orderBy("chapter_id")
    catalogue = chapters.select("course_id", "chapter_id").distinct().withColumn("position", F.row_number().over(order))
    seen = viewed_pairs(views).join(catalogue, "chapter_id")
    # One pass over the pairs serves both counts: each gives a row for its user and course, and one without a user for its chapter.
    rows = F.stack(F.lit(2), "user_id", "course_id", F.lit(None).cast("long"), "chapter_id").alias("user_id", "group_id")
    reached = seen.select("chapter_id", rows).groupBy("user_id", "group_id").agg(
        F.max("chapter_id").alias("chapter_id"), F.count_if(F.col("user_id").isNull()).alias("viewers")
    )
    counts = reached.groupBy("chapter_id").agg(F.sum("viewers").alias("viewers"), F.count("user_id").alias("stopped_here"))
    found = catalogue.join(counts, "chapter_id", "left")
    return found.select("course_id", "chapter_id", "position", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("viewers", "stopped_here")])


# Reference SQL (DuckDB dialect).

_COURSES = "(SELECT DISTINCT chapter_id, course_id FROM chapters)"

RELATED_COURSES_SQL = f"""
WITH v AS (
  SELECT DISTINCT c.course_id, v.user_id FROM chapter_views v JOIN {_COURSES} c USING (chapter_id)
  WHERE v.user_id IS NOT NULL),
n AS (SELECT course_id, count(*) AS n FROM v GROUP BY 1),
p AS (
  SELECT a.course_id, b.course_id AS related_id, count(*) AS shared
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.course_id <> b.course_id GROUP BY 1, 2),
s AS (
  SELECT p.*, shared / (x.n + y.n - shared) AS similarity
  FROM p JOIN n x ON x.course_id = p.course_id JOIN n y ON y.course_id = p.related_id),
r AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, related_id) AS rank FROM s)
SELECT course_id, CAST(rank AS INTEGER) AS rank, related_id, CAST(shared AS BIGINT) AS shared_viewers, similarity
FROM r WHERE rank <= 5
"""

NEXT_COURSES_SQL = f"""
WITH s AS (
  SELECT v.user_id, c.course_id, min(v.viewed_at) AS start
  FROM chapter_views v JOIN {_COURSES} c USING (chapter_id) WHERE v.user_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, lead(course_id) OVER (PARTITION BY user_id ORDER BY start, course_id) AS next_course_id FROM s),
n AS (SELECT course_id, count(*) AS n FROM s GROUP BY 1)
SELECT f.course_id, next_course_id, CAST(count(*) AS BIGINT) AS users, count(*) / any_value(n.n) AS share
FROM f JOIN n USING (course_id) WHERE next_course_id IS NOT NULL GROUP BY 1, 2
"""

COURSE_DROPOFF_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY chapter_id) AS position FROM {_COURSES}),
v AS (
  SELECT DISTINCT v.user_id, c.* FROM chapter_views v JOIN c USING (chapter_id) WHERE v.user_id IS NOT NULL),
f AS (SELECT user_id, course_id, max(position) AS position FROM v GROUP BY 1, 2)
SELECT c.course_id, c.chapter_id, CAST(c.position AS INTEGER) AS position,
       CAST((SELECT count(*) FROM v WHERE v.chapter_id = c.chapter_id) AS BIGINT) AS viewers,
       CAST((SELECT count(*) FROM f WHERE f.course_id = c.course_id AND f.position = c.position) AS BIGINT)
         AS stopped_here
FROM c
"""
