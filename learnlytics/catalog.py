"""Every job of the library as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the platform tables, one ``<table>.parquet``
each. Each function reads the tables it needs, runs its job over the whole of
them and returns the result as a DataFrame. Jobs that must write tables,
quarantines, stream state or models put them in fresh folders under the
session's shared folder (see ``learnlytics.sources.workspace``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.ml import evaluation, gym, recommend, subscribers
from learnlytics.ml import houses as ml_houses
from learnlytics.ml import trials as ml_trials
from learnlytics.plans import audience, courses, exams, houses, keywords, logs, trials
from learnlytics.sources.tables import read_table, table_path
from learnlytics.sources.workspace import fresh_dir
from learnlytics.streaming import feeds
from learnlytics.streaming import jobs as stream_jobs

log = logging.getLogger("learnlytics.catalog")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the data folder, read with its declared schema."""
    return read_table(spark, data_dir, name)


# Courses ---------------------------------------------------------------------


def course_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each course's chapters each user viewed, with its points."""
    return courses.course_completion(
        _t(spark, data_dir, "chapter_views"), _t(spark, data_dir, "chapters")
    )


def course_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled courses ranked by total completion points, read from files and written out."""
    return courses.rank_courses_from_files(
        spark,
        [table_path(data_dir, "chapter_views")],
        table_path(data_dir, "chapters"),
        table_path(data_dir, "course_titles"),
        fresh_dir(spark, "course_ranking"),
    )


def chapter_views_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid views with their course; invalid ones go to a written quarantine."""
    gate = courses.clean_views(
        _t(spark, data_dir, "chapter_views"),
        _t(spark, data_dir, "chapters"),
        fresh_dir(spark, "chapter_views_clean"),
    )
    log.info("chapter_views_clean: %d valid, %d quarantined", gate.valid_rows, gate.quarantined_rows)
    return gate.valid


def chapter_views_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewed (user, chapter) pairs, written while counting input rows."""
    pairs, rows = courses.dedup_views(
        _t(spark, data_dir, "chapter_views"), fresh_dir(spark, "chapter_views_dedup")
    )
    log.info("chapter_views_dedup: %d input rows read", rows)
    return pairs


def chapter_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows missing an id, distinct viewers and distinct pairs of the view log."""
    return courses.view_totals(_t(spark, data_dir, "chapter_views"))


def views_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """View rows per user with each user's rank, heaviest first."""
    return courses.views_per_user(_t(spark, data_dir, "chapter_views"))


def user_chapter_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's viewed chapters as one sorted list with repeats."""
    return courses.user_chapter_lists(_t(spark, data_dir, "chapter_views"))


def user_chapter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's viewed chapters as parallel lists of chapter ids and repeat counts."""
    runs = courses.user_chapter_runs(_t(spark, data_dir, "chapter_views"))
    return runs.select(
        "user_id",
        F.col("runs.chapter_id").alias("chapter_ids"),
        F.col("runs.repeats").alias("repeats"),
        "n_views",
    )


def course_titles_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses with chapters and their upper-cased title, or BLANK."""
    return courses.course_titles_left(
        _t(spark, data_dir, "chapters"), _t(spark, data_dir, "course_titles")
    )


def titled_course_views_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every titled course with its view rows, zero when unwatched."""
    return courses.titled_course_views(
        _t(spark, data_dir, "chapter_views"),
        _t(spark, data_dir, "chapters"),
        _t(spark, data_dir, "course_titles"),
    )


def course_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewers per course."""
    return courses.course_viewers(
        _t(spark, data_dir, "chapter_views"), _t(spark, data_dir, "chapters")
    )


def course_viewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct viewers per course."""
    return courses.course_viewers_approx(
        _t(spark, data_dir, "chapter_views"), _t(spark, data_dir, "chapters")
    )


def course_user_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """User x course matrix of completion percentages."""
    return courses.course_user_matrix(
        _t(spark, data_dir, "chapter_views"), _t(spark, data_dir, "chapters")
    )


def course_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers per completion-points tier and the resulting score, per course."""
    return courses.course_score_breakdown(
        _t(spark, data_dir, "chapter_views"), _t(spark, data_dir, "chapters")
    )


def course_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion percentage per (user, course)."""
    return courses.course_ratings(
        _t(spark, data_dir, "chapter_views"), _t(spark, data_dir, "chapters")
    )


def related_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five courses per course whose viewers overlap most with its own."""
    return audience.related_courses(_t(spark, data_dir, "chapter_views"), _t(spark, data_dir, "chapters"))


def next_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses that the viewers of each course start next."""
    return audience.next_courses(_t(spark, data_dir, "chapter_views"), _t(spark, data_dir, "chapters"))


def course_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers of each chapter, and how many went no further in its course."""
    return audience.course_dropoff(_t(spark, data_dir, "chapter_views"), _t(spark, data_dir, "chapters"))


# Exams -----------------------------------------------------------------------


def exam_top_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A+ results per subject."""
    return exams.top_grade_counts(_t(spark, data_dir, "exam_results"))


def exam_students_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct students per exam year."""
    return exams.students_per_year(_t(spark, data_dir, "exam_results"))


def exam_students_per_year_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct students per exam year."""
    return exams.students_per_year_approx(_t(spark, data_dir, "exam_results"))


def exam_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest score per subject."""
    return exams.score_range(_t(spark, data_dir, "exam_results"))


def exam_subject_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of scores per subject and year, to two decimals."""
    return exams.subject_year_stats(_t(spark, data_dir, "exam_results"))


def exam_math_over_70(spark: SparkSession, data_dir: str) -> DataFrame:
    """Math results above 70."""
    return exams.math_over_70(_t(spark, data_dir, "exam_results"))


def exam_modern_art_2007(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modern Art results of 2007."""
    return exams.modern_art_2007(_t(spark, data_dir, "exam_results"))


def exam_math_after_2010(spark: SparkSession, data_dir: str) -> DataFrame:
    """Math results after 2010."""
    return exams.math_after_2010(_t(spark, data_dir, "exam_results"))


def exam_pass_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-grade, pass and subject-pass flags per result."""
    return exams.pass_flags(_t(spark, data_dir, "exam_results"))


def exam_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of passing results per subject and year under both pass rules."""
    return exams.pass_rates(_t(spark, data_dir, "exam_results"))


def exam_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of scores per subject."""
    return exams.score_quantiles(_t(spark, data_dir, "exam_results"))


# Subtitle keywords -----------------------------------------------------------


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent subtitle words that are not stop words."""
    return keywords.top_keywords(
        _t(spark, data_dir, "subtitle_lines"), _t(spark, data_dir, "boring_words")
    )


def subtitle_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every cleaned subtitle word that is not a stop word."""
    return keywords.word_counts(
        _t(spark, data_dir, "subtitle_lines"), _t(spark, data_dir, "boring_words")
    )


def subtitle_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of raw space-split subtitle tokens."""
    return keywords.token_totals(_t(spark, data_dir, "subtitle_lines"))


def subtitle_corrected_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtitle word frequencies after correcting known misspellings."""
    return keywords.corrected_word_counts(_t(spark, data_dir, "subtitle_lines"))


# Server logs -----------------------------------------------------------------


def _parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parsed_lines(_t(spark, data_dir, "server_logs"))


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines per level."""
    return logs.level_counts(_t(spark, data_dir, "server_logs"))


def log_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per level and the number of levels."""
    return logs.level_group_profile(_t(spark, data_dir, "server_logs"))


def log_lines_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed log lines, written with a quarantine of the unparseable ones."""
    gate = logs.stage_parsed_lines(
        _t(spark, data_dir, "server_logs"), fresh_dir(spark, "log_lines_parsed")
    )
    log.info("log_lines_parsed: %d parsed, %d quarantined", gate.valid_rows, gate.quarantined_rows)
    return gate.valid.drop("datetime", "pad_bits")


def log_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank, non-header log lines that do not parse, with the reason."""
    return logs.bad_lines(_t(spark, data_dir, "server_logs"))


def log_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per level and month name, ordered by level then month; bad lines quarantined."""
    counts, bad = logs.monthly_groups(_t(spark, data_dir, "server_logs"))
    log.info("log_monthly_report: %d lines quarantined", bad.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0])
    return logs.ranked_months(counts)


def log_monthly_report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """First hundred level-and-month counts in calendar order."""
    return logs.monthly_report_calendar(_parsed_logs(spark, data_dir))


def log_monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level x discovered month-name table of line counts."""
    return logs.monthly_pivot(_parsed_logs(spark, data_dir))


def log_monthly_pivot_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level x twelve-month table of line counts, zero-filled."""
    return logs.monthly_pivot_filled(_parsed_logs(spark, data_dir))


def log_level_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every level with every month and its line count."""
    return logs.level_month_grid(_parsed_logs(spark, data_dir))


def log_latest_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest event time per level."""
    return logs.latest_per_level(_parsed_logs(spark, data_dir))


def log_monthly_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per level and month, in calendar order, stated as SQL over a named view."""
    return logs.monthly_report_sql(_parsed_logs(spark, data_dir))


def log_report_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of (level, month) groups and their lines."""
    return logs.report_total(_parsed_logs(spark, data_dir))


# House sales -----------------------------------------------------------------


def house_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of every numeric house column."""
    return houses.house_profile(_t(spark, data_dir, "house_sales"))


def house_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of price with each numeric house column."""
    return houses.price_correlations(_t(spark, data_dir, "house_sales"))


def house_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of price, area, room and floor columns."""
    return houses.house_correlation_matrix(_t(spark, data_dir, "house_sales"))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the tuned house-price regression; the model is saved."""
    run = ml_houses.price_model(
        _t(spark, data_dir, "house_sales"), model_path=fresh_dir(spark, "price_model")
    )
    run.log_summary("price_model")
    return run.predictions


# Gym competitors -------------------------------------------------------------


def reps_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares predicted repetitions per competitor."""
    run = gym.reps_regression(_t(spark, data_dir, "gym_competitors"))
    run.log_summary("reps_regression")
    return run.predictions


def gym_gender_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index and one-hot vector of each competitor's gender."""
    return gym.gender_encoding(_t(spark, data_dir, "gym_competitors"))


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means sizes, squared error and silhouette for k = 2..8."""
    run = gym.cluster_sweep(_t(spark, data_dir, "gym_competitors"))
    return run.predictions


# Subscribers -----------------------------------------------------------------


def subscriber_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active subscriber months, zero-filled, with view and churn labels."""
    return subscribers.training_rows(_t(spark, data_dir, "subscriber_months"))


def subscriber_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 90/10 fit/test split of active subscriber months."""
    return subscribers.split_parts(_t(spark, data_dir, "subscriber_months"))


def subscriber_country_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber country codes indexed by frequency."""
    return subscribers.country_index(_t(spark, data_dir, "subscriber_months"))


def subscriber_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feature vectors of active subscriber months."""
    return subscribers.feature_vectors(_t(spark, data_dir, "subscriber_months"))


def views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the tuned next-month views regression."""
    run = subscribers.views_forecast(_t(spark, data_dir, "subscriber_months"))
    run.log_summary("views_forecast")
    return run.predictions


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the tuned churn classifier."""
    run = subscribers.churn_model(_t(spark, data_dir, "subscriber_months"))
    run.log_summary("churn_model")
    return run.predictions


def churn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per (true, predicted) churn label."""
    run = subscribers.churn_model(_t(spark, data_dir, "subscriber_months"))
    return evaluation.confusion_counts(run.predictions)


def churn_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """True- and false-positive rate of the churn classifier per label."""
    run = subscribers.churn_model(_t(spark, data_dir, "subscriber_months"))
    return evaluation.label_rates(run.predictions)


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly cohort still active in every later month."""
    return subscribers.retention(_t(spark, data_dir, "subscriber_months"))


def churn_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers of the latest month by their risk of watching nothing next month."""
    run = subscribers.churn_watchlist(_t(spark, data_dir, "subscriber_months"), fresh_dir(spark, "churn_watchlist"))
    run.log_summary("churn_watchlist")
    return run.predictions


# Free trials -----------------------------------------------------------------


def trial_country_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country group of each free trial."""
    return trials.trial_country_groups(_t(spark, data_dir, "free_trials"))


def trial_country_group_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country groups indexed by frequency among free trials."""
    return trials.country_group_index(_t(spark, data_dir, "free_trials"))


def trial_watch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial count, seconds watched, sum of square roots and paying trials."""
    return trials.watch_totals(_t(spark, data_dir, "free_trials"))


def trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out tree and forest predictions of trial conversion."""
    run = ml_trials.trial_conversion(_t(spark, data_dir, "free_trials"))
    run.log_summary("trial_conversion")
    return run.predictions


# Recommendations -------------------------------------------------------------

ACTIVE_SINCE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def course_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five recommended courses per fitted user, with a seen flag; the model is saved."""
    ratings = courses.course_ratings(
        _t(spark, data_dir, "chapter_views"), _t(spark, data_dir, "chapters")
    )
    run = recommend.recommend_courses(ratings, model_path=fresh_dir(spark, "course_recommender"))
    run.log_summary("course_recommendations")
    return run.predictions


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five recommended courses for users active since June 2026."""
    views = _t(spark, data_dir, "chapter_views")
    ratings = courses.course_ratings(views, _t(spark, data_dir, "chapters"))
    run = recommend.recommend_for_active_users(ratings, views, ACTIVE_SINCE)
    run.log_summary("recommend_for_users")
    return run.predictions


# Streams ---------------------------------------------------------------------
# Each job streams the landed feed table through a fresh checkpoint and
# returns the table it published once the available input is drained.


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.table_stream(spark, data_dir, "view_records")


def view_records_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watch record decoded and landed exactly once."""
    return stream_jobs.ingest_records(_records(spark, data_dir), fresh_dir(spark, "view_records_ingest"))


def watch_time_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch time per course in two-minute tumbling windows."""
    return stream_jobs.tumbling_watch_time(_records(spark, data_dir), fresh_dir(spark, "watch_time_tumbling"))


def watch_time_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch time per course over the trailing hour, every minute."""
    return stream_jobs.sliding_watch_time(_records(spark, data_dir), fresh_dir(spark, "watch_time_sliding"))


def watch_time_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten courses per trailing-hour window."""
    return stream_jobs.watch_time_leaderboard(
        _records(spark, data_dir), fresh_dir(spark, "watch_time_leaderboard")
    )


def watch_time_daily_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch time per day and course, counting records that were sent again once."""
    return stream_jobs.daily_watch_time_once(_records(spark, data_dir), fresh_dir(spark, "watch_time_daily_once"))


def watch_time_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running watch time per course from streaming SQL."""
    return stream_jobs.watch_time_by_course(_records(spark, data_dir), fresh_dir(spark, "watch_time_by_course"))


def watch_events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch records with the ids of the courses their titles name."""
    return stream_jobs.enriched_records(
        _records(spark, data_dir),
        _t(spark, data_dir, "course_titles"),
        fresh_dir(spark, "watch_events_enriched"),
    )


def watch_time_tumbling_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed two-minute windows of watch time under a ten-minute lateness bound."""
    return stream_jobs.watermarked_watch_time(
        _records(spark, data_dir), fresh_dir(spark, "watch_time_tumbling_watermarked")
    )


def log_level_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed log lines per level over two-minute windows every five seconds of arrival."""
    return stream_jobs.sliding_level_counts(
        feeds.table_stream(spark, data_dir, "server_logs"), fresh_dir(spark, "log_level_sliding_counts")
    )
