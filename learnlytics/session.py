"""Session settings for running the jobs at scale.

``CLUSTER_DEFAULTS`` is the profile the jobs are designed for: adaptive query
execution (runtime coalescing of small shuffle partitions, splitting of skewed
ones, runtime broadcast of sides that turn out small), input splits sized to
fit executor memory, a RocksDB state store so streaming state can exceed the
JVM heap, and UTC as the session time zone. ``builder`` applies the profile
under whatever the caller or spark-submit already set.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

CLUSTER_DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Partitioned writes keep a few files open instead of sorting all rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = 128 * 1024**2, minimum: int = 8) -> int:
    """Initial shuffle partition count so each partition holds about ``target_bytes``.

    Adaptive execution coalesces what turns out smaller at run time, so it is
    safe to size for the largest shuffle a job performs.
    """
    return max(minimum, math.ceil(shuffle_bytes / target_bytes))


def merged_conf(existing: dict[str, str], overrides: dict[str, str] | None = None) -> dict[str, str]:
    """The settings to apply: defaults, then overrides, never replacing ``existing`` ones."""
    wanted = dict(CLUSTER_DEFAULTS)
    wanted.update(overrides or {})
    return {k: v for k, v in wanted.items() if k not in existing}


def builder(app_name: str, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder carrying the cluster profile beneath settings already given.

    Settings passed to spark-submit or in spark-defaults win over the profile.
    """
    from pyspark import SparkConf

    existing = dict(SparkConf().getAll())
    b = SparkSession.builder.appName(app_name)
    for key, value in merged_conf(existing, overrides).items():
        b = b.config(key, value)
    return b
