"""learnlytics: Spark-native analytics for an online-course platform.

The package turns raw platform data (chapter views, course catalogues, server
logs, subtitles, exam results, subscriber and trial records, a watch-record
feed) into reports, rankings, streaming aggregates and fitted models.

Layout:

* ``sources``   -- table, file and stream readers; table and stream writers.
* ``functions`` -- column expressions for text, dates and business rules.
* ``operators`` -- reusable DataFrame operators (ranking, profiling, splits,
  quality gates, joins with checked broadcasts).
* ``plans``     -- end-to-end batch jobs over the platform tables.
* ``streaming`` -- Structured Streaming jobs over the watch-record and log feeds.
* ``ml``        -- feature encoding, model recipes and evaluation.
* ``catalog``   -- every job as a function of ``(spark, data_dir)``.
* ``session``   -- the cluster settings profile the jobs are designed for.

Run a job from the command line with ``python -m learnlytics <job> <data_dir>``.
"""

__version__ = "0.1.0"
