"""Course engagement: completion, points, rankings and per-course audiences.

Inputs are the raw view log (``user_id, chapter_id, viewed_at``), the chapter
catalogue (``chapter_id, course_id``; a chapter may be listed more than once)
and the course titles (``course_id, title``).

Scale notes. The view log is the only large input and may be dominated by a
few heavy users. Every plan here dedups or aggregates it with map-side partial
aggregation before any shuffle, keys those shuffles on composite keys such as
(user, chapter) or (user, course) so that one heavy user spreads over many
tasks, and joins the catalogue and titles -- tables sized by the course
catalogue, not by traffic -- in whatever way Spark finds cheapest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.rules import completion_points
from learnlytics.operators.quality import GateResult, quality_gate
from learnlytics.operators.ranking import global_position, small_position
from learnlytics.sources.files import read_many
from learnlytics.sources.tables import CHAPTER_VIEWS, CHAPTERS, COURSE_TITLES


def counted_views(views: DataFrame) -> DataFrame:
    """View rows that count: both ids present."""
    return views.where(F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull())


def chapter_copies(chapters: DataFrame) -> DataFrame:
    """One row per catalogue chapter: chapter_id, course_id, copies (its row count)."""
    return chapters.groupBy("chapter_id", "course_id").agg(F.count(F.lit(1)).alias("copies"))


def course_sizes(chapters: DataFrame) -> DataFrame:
    """chapters_total per course: its number of catalogue rows, repeats included."""
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("chapters_total"))


def viewed_pairs(views: DataFrame) -> DataFrame:
    """Distinct (user_id, chapter_id) pairs among counted views."""
    return counted_views(views).select("user_id", "chapter_id").distinct()


def course_completion(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Share of each course's chapters each user has viewed, and its points.

    Columns: user_id, course_id, chapters_seen, chapters_total, completion, points.
    A (user, chapter) pair counts once; a chapter listed twice in the
    catalogue counts twice on both sides of the ratio.
    """
    catalogue = chapter_copies(chapters)
    sizes = course_sizes(chapters)
    seen = (
        viewed_pairs(views)
        .join(catalogue, "chapter_id")
        .groupBy("user_id", "course_id")
        .agg(F.sum("copies").alias("chapters_seen"))
    )
    completion = F.col("chapters_seen").cast("double") / F.col("chapters_total")
    return (
        seen.join(sizes, "course_id")
        .select(
            "user_id",
            "course_id",
            F.col("chapters_seen").cast("bigint").alias("chapters_seen"),
            F.col("chapters_total").cast("bigint").alias("chapters_total"),
            completion.alias("completion"),
        )
        .withColumn("points", completion_points(F.col("completion")))
    )


def course_ratings(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Completion percentage per (user, course): the explicit rating a recommender learns.

    rating = 100 x chapters_seen / chapters_total, in (0, 100].
    """
    return course_completion(views, chapters).select(
        "user_id",
        "course_id",
        ((F.col("chapters_seen") * 100).cast("double") / F.col("chapters_total")).alias("rating"),
    )


def course_scores(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """score per viewed course: the sum of its viewers' completion points."""
    return (
        course_completion(views, chapters)
        .groupBy("course_id")
        .agg(F.sum("points").cast("bigint").alias("score"))
    )


def course_score_breakdown(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """How each viewed course's score is made up: viewers per points tier.

    Columns: course_id, viewers, tier_10, tier_4, tier_2, tier_0, score, where
    score = 10 x tier_10 + 4 x tier_4 + 2 x tier_2.
    """
    pts = F.col("points")
    return course_completion(views, chapters).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(pts == 10).alias("tier_10"),
        F.count_if(pts == 4).alias("tier_4"),
        F.count_if(pts == 2).alias("tier_2"),
        F.count_if(pts == 0).alias("tier_0"),
        F.sum(pts).cast("bigint").alias("score"),
    )


def course_ranking(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Titled courses ranked by score descending, then course_id.

    Columns: rank, course_id, title, score. Unknown chapters, unviewed and
    untitled courses drop out; a viewed course with score 0 stays. The ranked
    set is bounded by the title catalogue, so a plain window numbers it.
    """
    ranked = course_scores(views, chapters).join(
        titles.select("course_id", "title"), "course_id"
    )
    ranked = small_position(ranked, [F.col("score").desc(), F.col("course_id").asc()])
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "course_id", "title", "score"
    )


def rank_courses_from_files(
    spark: SparkSession,
    view_paths: list[str],
    chapters_path: str,
    titles_path: str,
    output_path: str,
    fmt: str = "parquet",
) -> DataFrame:
    """The ranking job from raw files to a written table.

    Views may come from many paths or globs and are read as one input. Every
    input is read with its declared schema; in CSV input an id that is not an
    integer fails the job (FAILFAST) instead of becoming null. The ranking is
    written ordered by rank, and the written table is returned.
    """
    views = read_many(spark, view_paths, CHAPTER_VIEWS, fmt)
    chapters = read_many(spark, [chapters_path], CHAPTERS, fmt)
    titles = read_many(spark, [titles_path], COURSE_TITLES, fmt)
    ranking = course_ranking(views, chapters, titles)
    ranking.orderBy("rank").write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path).orderBy("rank")


def clean_views(views: DataFrame, chapters: DataFrame, out_dir: str) -> GateResult:
    """Validate raw views: attach the course, quarantine what cannot be used.

    A row is valid when both ids are present and the chapter is in the
    catalogue. Invalid rows go to the quarantine with reason ``null_user_id``,
    ``null_chapter_id`` or ``unknown_chapter`` (first that applies). Repeated
    input rows stay repeated; a chapter listed twice does not double a row.
    """
    courses = chapters.select("chapter_id", "course_id").distinct()
    classified = views.join(courses, "chapter_id", "left").select(
        "user_id",
        "chapter_id",
        "viewed_at",
        "course_id",
        F.when(F.col("user_id").isNull(), "null_user_id")
        .when(F.col("chapter_id").isNull(), "null_chapter_id")
        .when(F.col("course_id").isNull(), "unknown_chapter")
        .alias("reason"),
    )
    return quality_gate(classified, "reason", out_dir)


def dedup_views(views: DataFrame, out_path: str) -> tuple[DataFrame, int]:
    """Write distinct (user_id, chapter_id) pairs; return them and the input row count.

    One aggregate per (user_id, chapter_id) both dedups the pairs and counts
    the rows behind each; groups with a missing id are written beside the
    pairs under ``kind=skipped``. The input row count is the sum of those
    per-group counts, read back from the written table, so the log itself is
    read once.
    """
    groups = views.groupBy("user_id", "chapter_id").agg(F.count(F.lit(1)).alias("rows"))
    kind = F.when(
        F.col("user_id").isNotNull() & F.col("chapter_id").isNotNull(), F.lit("pair")
    ).otherwise(F.lit("skipped"))
    groups.withColumn("kind", kind).write.mode("errorifexists").partitionBy("kind").parquet(out_path)
    stored = views.sparkSession.read.schema(
        "user_id bigint, chapter_id bigint, rows bigint, kind string"
    ).parquet(out_path)
    rows = stored.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    pairs = stored.where(F.col("kind") == "pair").select("user_id", "chapter_id")
    return pairs, int(rows)


def view_totals(views: DataFrame) -> DataFrame:
    """One row: view_rows, null_id_rows, viewers, pairs.

    Plan: one aggregate per (user, chapter), which holds all the volume and
    spreads heavy users over many keys, then a one-row total. A row without a
    chapter and without weight stands for each user, so that the same aggregate
    also finds the distinct users and no second one per user is needed.
    """
    users = views.select("user_id", F.lit(None).cast("bigint").alias("chapter_id"), F.lit(0).alias("n"))
    groups = (
        views.select("user_id", "chapter_id", F.lit(1).alias("n"))
        .union(users)
        .groupBy("user_id", "chapter_id")
        .agg(F.sum("n").alias("n"))
    )
    user_known, chapter_known = F.col("user_id").isNotNull(), F.col("chapter_id").isNotNull()
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("view_rows"),
        F.coalesce(F.sum(F.when(~(user_known & chapter_known), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_id_rows"),
        F.count_if(user_known & ~chapter_known).cast("bigint").alias("viewers"),
        F.count_if(user_known & chapter_known).cast("bigint").alias("pairs"),
    )


def views_per_user(views: DataFrame) -> DataFrame:
    """View rows per user, heaviest first: user_id, views, rank.

    The user table grows with the audience, so the rank is a distributed
    global position rather than a single-partition window.
    """
    counts = (
        views.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return global_position(counts, [F.col("views").desc(), F.col("user_id").asc()]).select(
        "user_id", "views", "rank"
    )


def user_chapter_runs(views: DataFrame) -> DataFrame:
    """Each user's viewed chapters in run form: user_id, runs (ascending chapter_id, repeats), n_views.

    The shuffle carries (chapter, repeat count) pairs, pre-aggregated on the
    map side per (user, chapter), so a heavy user moves at most one entry per
    distinct chapter and the row stays bounded by the chapter catalogue.
    """
    per_pair = (
        counted_views(views)
        .groupBy("user_id", "chapter_id")
        .agg(F.count(F.lit(1)).alias("repeats"))
    )
    return per_pair.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("chapter_id", "repeats"))).alias("runs"),
        F.sum("repeats").cast("bigint").alias("n_views"),
    )


def user_chapter_lists(views: DataFrame) -> DataFrame:
    """Each user's viewed chapters as one ascending list, repeats kept: user_id, chapters, n_views.

    Built from ``user_chapter_runs``; the runs are expanded only when the
    output row is formed. The expanded list holds one element per view, so a
    user with more views than an array can hold (about two billion) should be
    read in run form instead.
    """
    expanded = F.flatten(
        F.transform("runs", lambda r: F.array_repeat(r["chapter_id"], r["repeats"].cast("int")))
    )
    return user_chapter_runs(views).select("user_id", expanded.alias("chapters"), "n_views")


def course_titles_left(chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Every course with chapters and its title upper-cased, BLANK when untitled."""
    courses = chapters.select("course_id").distinct()
    named = courses.join(titles.select("course_id", "title"), "course_id", "left")
    return named.select("course_id", F.coalesce(F.upper("title"), F.lit("BLANK")).alias("title_upper"))


def titled_course_views(views: DataFrame, chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Every titled course with the number of view rows of its chapters (0 if none).

    Views are counted per chapter first (partial aggregation), so only one row
    per chapter meets the catalogue.
    """
    per_chapter = (
        views.where(F.col("chapter_id").isNotNull())
        .groupBy("chapter_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    courses = chapters.select("chapter_id", "course_id").distinct()
    per_course = (
        per_chapter.join(courses, "chapter_id")
        .groupBy("course_id")
        .agg(F.sum("n").alias("views"))
    )
    return (
        per_course.join(titles.select("course_id", "title"), "course_id", "right")
        .select(
            "course_id",
            "title",
            F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
        )
    )


def _course_viewer_rows(views: DataFrame, chapters: DataFrame) -> DataFrame:
    courses = chapters.select("chapter_id", "course_id").distinct()
    return counted_views(views).join(courses, "chapter_id").select("course_id", "user_id")


def course_viewers(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Exact number of distinct viewers per course: course_id, viewers."""
    return (
        _course_viewer_rows(views, chapters)
        .groupBy("course_id")
        .agg(F.count_distinct("user_id").alias("viewers"))
    )


def course_viewers_approx(
    views: DataFrame, chapters: DataFrame, relative_error: float = 0.0125
) -> DataFrame:
    """Estimated distinct viewers per course from a HyperLogLog++ sketch.

    Sketches merge map-side, so the shuffle carries one fixed-size sketch per
    course per task whatever the audience size. The estimate is clamped to
    [1, view rows of the course].
    """
    return (
        _course_viewer_rows(views, chapters)
        .groupBy("course_id")
        .agg(
            F.approx_count_distinct("user_id", relative_error).alias("est"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(
            "course_id",
            F.least(F.greatest(F.col("est"), F.lit(1)), F.col("rows"))
            .cast("bigint")
            .alias("viewers_estimate"),
        )
    )


def course_user_matrix(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """User x course matrix of completion percentages; one column ``course_<id>`` per course.

    Cells the user never viewed are null. The pivot columns are the courses of
    the catalogue, listed up front so Spark skips its discovery pass.
    """
    ratings = course_ratings(views, chapters)
    course_ids = sorted(r["course_id"] for r in chapters.select("course_id").distinct().collect())
    wide = ratings.groupBy("user_id").pivot("course_id", course_ids).agg(F.first("rating"))
    return wide.select(
        "user_id", *[F.col(str(c)).alias(f"course_{c}") for c in course_ids]
    )


# Reference SQL (DuckDB dialect) stating what each query returns, over tables
# registered as views under their own names.

COURSE_COMPLETION_SQL = """
WITH pairs AS (
  SELECT DISTINCT user_id, chapter_id FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL),
totals AS (SELECT course_id, count(*) AS chapters_total FROM chapters GROUP BY course_id),
seen AS (
  SELECT p.user_id, c.course_id, count(*) AS chapters_seen
  FROM pairs p JOIN chapters c ON p.chapter_id = c.chapter_id GROUP BY 1, 2),
ratio AS (
  SELECT s.user_id, s.course_id, s.chapters_seen, t.chapters_total,
         CAST(s.chapters_seen AS DOUBLE) / CAST(t.chapters_total AS DOUBLE) AS completion
  FROM seen s JOIN totals t USING (course_id))
SELECT user_id, course_id, CAST(chapters_seen AS BIGINT) AS chapters_seen,
       CAST(chapters_total AS BIGINT) AS chapters_total, completion,
       CAST(CASE WHEN completion > CAST(0.9 AS DOUBLE) THEN 10
                 WHEN completion > CAST(0.5 AS DOUBLE) THEN 4
                 WHEN completion > CAST(0.25 AS DOUBLE) THEN 2 ELSE 0 END AS BIGINT) AS points
FROM ratio
"""

COURSE_RANKING_SQL = f"""
WITH completion AS ({COURSE_COMPLETION_SQL}),
scores AS (SELECT course_id, CAST(sum(points) AS BIGINT) AS score FROM completion GROUP BY course_id)
SELECT CAST(row_number() OVER (ORDER BY s.score DESC, s.course_id) AS INTEGER) AS rank,
       s.course_id, t.title, s.score
FROM scores s JOIN course_titles t USING (course_id)
"""

COURSE_SCORE_BREAKDOWN_SQL = f"""
WITH completion AS ({COURSE_COMPLETION_SQL})
SELECT course_id, CAST(count(*) AS BIGINT) AS viewers,
       CAST(count(*) FILTER (WHERE points = 10) AS BIGINT) AS tier_10,
       CAST(count(*) FILTER (WHERE points = 4) AS BIGINT) AS tier_4,
       CAST(count(*) FILTER (WHERE points = 2) AS BIGINT) AS tier_2,
       CAST(count(*) FILTER (WHERE points = 0) AS BIGINT) AS tier_0,
       CAST(sum(points) AS BIGINT) AS score
FROM completion GROUP BY course_id
"""

COURSE_RATINGS_SQL = f"""
WITH completion AS ({COURSE_COMPLETION_SQL})
SELECT user_id, course_id,
       CAST(chapters_seen * 100 AS DOUBLE) / CAST(chapters_total AS DOUBLE) AS rating
FROM completion
"""

CHAPTER_VIEWS_CLEAN_SQL = """
SELECT v.user_id, v.chapter_id, v.viewed_at, c.course_id
FROM chapter_views v
JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c ON v.chapter_id = c.chapter_id
WHERE v.user_id IS NOT NULL
"""

CHAPTER_VIEWS_DEDUP_SQL = """
SELECT DISTINCT user_id, chapter_id FROM chapter_views
WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL
"""

CHAPTER_VIEW_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS view_rows,
       CAST(count(*) FILTER (WHERE user_id IS NULL OR chapter_id IS NULL) AS BIGINT) AS null_id_rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS viewers,
       CAST((SELECT count(*) FROM (SELECT DISTINCT user_id, chapter_id FROM chapter_views
             WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL)) AS BIGINT) AS pairs
FROM chapter_views
"""

VIEWS_PER_USER_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS views,
       CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank
FROM chapter_views WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_CHAPTER_LISTS_SQL = """
SELECT user_id, list_sort(list(chapter_id)) AS chapters, CAST(count(*) AS BIGINT) AS n_views
FROM chapter_views WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL GROUP BY user_id
"""

USER_CHAPTER_RUNS_SQL = """
WITH p AS (
  SELECT user_id, chapter_id, count(*) AS repeats FROM chapter_views
  WHERE user_id IS NOT NULL AND chapter_id IS NOT NULL GROUP BY ALL)
SELECT user_id, list(chapter_id ORDER BY chapter_id) AS chapter_ids,
       list(CAST(repeats AS BIGINT) ORDER BY chapter_id) AS repeats,
       CAST(sum(repeats) AS BIGINT) AS n_views
FROM p GROUP BY user_id
"""

COURSE_TITLES_LEFT_SQL = """
SELECT c.course_id, coalesce(upper(t.title), 'BLANK') AS title_upper
FROM (SELECT DISTINCT course_id FROM chapters) c LEFT JOIN course_titles t USING (course_id)
"""

TITLED_COURSE_VIEWS_SQL = """
WITH per_course AS (
  SELECT c.course_id, count(*) AS views
  FROM chapter_views v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c
    ON v.chapter_id = c.chapter_id
  GROUP BY c.course_id)
SELECT t.course_id, t.title, CAST(coalesce(p.views, 0) AS BIGINT) AS views
FROM course_titles t LEFT JOIN per_course p USING (course_id)
"""

COURSE_VIEWERS_SQL = """
SELECT c.course_id, CAST(count(DISTINCT v.user_id) AS BIGINT) AS viewers
FROM chapter_views v JOIN (SELECT DISTINCT chapter_id, course_id FROM chapters) c
  ON v.chapter_id = c.chapter_id
WHERE v.user_id IS NOT NULL
GROUP BY c.course_id
"""
