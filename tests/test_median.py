"""Exact medians against Python's, with and without a good first bracket."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from learnlytics.operators import median
from learnlytics.plans import houses


@pytest.fixture(scope="module")
def values():
    rng = random.Random(4)
    groups = {"hot": 6001, "even": 400, "one": 1, "two": 2, None: 51, "none": 3}
    rows = [(g, None if g == "none" else rng.choice([7.0, rng.gauss(0, 1e6), float(rng.randint(-50, 50))])) for g, n in groups.items() for _ in range(n)]
    return rows + [("hot", None)] * 20


@pytest.mark.parametrize("accuracy", [median.ACCURACY, 20])
def test_medians_of_groups_and_of_all(spark, values, accuracy):
    df = spark.createDataFrame(values, "g string, v double").repartition(6)
    expected = {}
    for g, v in values:
        if v is not None:
            expected.setdefault(g, []).append(v)
    got = {r.g: r["median"] for r in median.exact_median(df, ["g"], "v", accuracy).collect()}
    assert got == {g: statistics.median(vs) for g, vs in expected.items()}
    assert median.exact_median(df, [], "v", accuracy).first()["median"] == statistics.median(v for _, v in values if v is not None)


def test_a_missed_bracket_is_counted_again(spark, values, monkeypatch):
    # A sketch that is far off, made up for the test.
    monkeypatch.setattr(median.F, "percentile_approx", lambda *_: F.array(F.lit(1e9), F.lit(2e9)))
    df = spark.createDataFrame(values, "g string, v double").where("g = 'hot' and v is not null")
    assert median.exact_median(df, ["g"], "v").first()["median"] == statistics.median(v for g, v in values if g == "hot" and v is not None)


def test_zipcodes_without_area_or_price(spark):
    sales = [(1, 100.0, 10), (1, 300.0, 10), (2, 200.0, 0), (3, 0.0, 5)]
    got = houses.zipcode_prices(spark.createDataFrame(sales, "zipcode int, price double, sqft_living int")).collect()
    assert [tuple(r) for r in sorted(got)] == [
        (1, 1, 2, 200.0, 20.0, 200 / 150), (2, 2, 1, 200.0, None, 200 / 150), (3, 3, 1, 0.0, 0.0, 0.0),
    ]
