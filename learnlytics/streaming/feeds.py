"""Streaming sources: a message-queue topic, a TCP line feed, and landed files.

All three yield streaming DataFrames with the same columns the jobs expect:

* watch records with the fixed record layout of a Kafka topic (key, value,
  topic, partition, offset, timestamp, timestampType);
* log lines as ``value`` with their arrival time ``received_at``.

The file source replays records already landed as Parquet, which is how the
jobs are driven when no broker is at hand; Spark tracks which files it has
processed in the query checkpoint, so a restart neither skips nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.sources.tables import SCHEMAS, table_path


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to ``topic``; by default start from the latest offsets.

    Needs the Spark Kafka connector on the classpath. Offsets are kept in the
    query checkpoint, not committed to a consumer group.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP feed, with the time each arrived as ``received_at``.

    The socket source keeps no replayable position, so it suits demos and
    tests; production feeds should come through a replayable source.
    """
    lines = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return lines.select("value", F.col("timestamp").alias("received_at"))


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a landed Parquet table (a file or a folder of files) with its declared schema."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path, name):
        # A file stream watches folders: watch the parent, admitting only this file.
        parent, base = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str, name: str) -> bool:
    """Whether ``path`` is one Parquet file rather than a folder of them, on any file system."""
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    base = path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + base)


def folder_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream every Parquet file landed in ``folder`` with the declared schema of ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
