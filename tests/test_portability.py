"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics import catalog

JOBS = ["log_lines_parsed", "log_latest_per_level", "watch_time_tumbling", "subscriber_training_rows"]


def _rows(df) -> list[str]:
    cols = [
        F.unix_micros(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.TimestampType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return sorted(map(repr, df.select(*cols).collect()))


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize(
    "key,first,second",
    [
        ("spark.sql.session.timeZone", "UTC", "America/Los_Angeles"),
        ("spark.sql.ansi.enabled", "true", "false"),
    ],
)
def test_setting_does_not_change_results(spark, sf0001, name, key, first, second):
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, first)
        a = _rows(getattr(catalog, name)(spark, sf0001))
        spark.conf.set(key, second)
        b = _rows(getattr(catalog, name)(spark, sf0001))
    finally:
        spark.conf.set(key, before)
    assert a == b
