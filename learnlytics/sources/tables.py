"""Declared schemas of the platform tables and a reader for a table folder.

Every table is one Parquet dataset named ``<table>.parquet`` inside a data
folder. Reading with a declared schema skips footer inference across files and
makes a type change in the data fail loudly instead of silently widening.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHAPTER_VIEWS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("chapter_id", T.LongType()),
        T.StructField("viewed_at", T.TimestampType()),
    ]
)

CHAPTERS = T.StructType(
    [
        T.StructField("chapter_id", T.LongType()),
        T.StructField("course_id", T.LongType()),
    ]
)

COURSE_TITLES = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("title", T.StringType()),
    ]
)

# The fixed record layout of a message-queue topic, as a Kafka source delivers it.
VIEW_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SERVER_LOGS = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SUBTITLE_LINES = T.StructType([T.StructField("value", T.StringType())])

BORING_WORDS = T.StructType([T.StructField("word", T.StringType())])

EXAM_RESULTS = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("grade", T.StringType()),
    ]
)

GYM_COMPETITORS = T.StructType(
    [
        T.StructField("competitor_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("no_of_reps", T.IntegerType()),
    ]
)

_HOUSE_ORDER = [
    ("id", T.LongType()),
    ("date", T.StringType()),
    ("price", T.DoubleType()),
    ("bedrooms", None),
    ("bathrooms", T.DoubleType()),
    ("sqft_living", None),
    ("sqft_lot", None),
    ("floors", T.DoubleType()),
    ("waterfront", None),
    ("view", None),
    ("condition", None),
    ("grade", None),
    ("sqft_above", None),
    ("sqft_basement", None),
    ("yr_built", None),
    ("yr_renovated", None),
    ("zipcode", None),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("sqft_living15", None),
    ("sqft_lot15", None),
]
HOUSE_SALES = T.StructType(
    [T.StructField(n, t if t is not None else T.IntegerType()) for n, t in _HOUSE_ORDER]
)

SUBSCRIBER_MONTHS = T.StructType(
    [
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("payment_method_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("rebill_period_in_months", T.IntegerType()),
        T.StructField("first_sub", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("all_time_views", T.IntegerType()),
        T.StructField("last_month_views", T.IntegerType()),
        T.StructField("next_month_views", T.IntegerType()),
        T.StructField("is_cancelled", T.BooleanType()),
        T.StructField("observation_date", T.DateType()),
    ]
)

FREE_TRIALS = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("rebill_period", T.IntegerType()),
        T.StructField("chapter_access_count", T.IntegerType()),
        T.StructField("seconds_watched", T.IntegerType()),
        T.StructField("payments_made", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "chapter_views": CHAPTER_VIEWS,
    "chapters": CHAPTERS,
    "course_titles": COURSE_TITLES,
    "view_records": VIEW_RECORDS,
    "server_logs": SERVER_LOGS,
    "subtitle_lines": SUBTITLE_LINES,
    "boring_words": BORING_WORDS,
    "exam_results": EXAM_RESULTS,
    "gym_competitors": GYM_COMPETITORS,
    "house_sales": HOUSE_SALES,
    "subscriber_months": SUBSCRIBER_MONTHS,
    "free_trials": FREE_TRIALS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside the data folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one platform table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    should select and filter on the returned frame rather than ahead of it.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))
