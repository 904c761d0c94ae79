"""House-sales profiling: per-column statistics and Pearson correlations.

Each report reads the table once: all columns' (or all pairs') statistics are
gathered by a single aggregate, then turned into one row per column or pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.operators.median import exact_median
from learnlytics.operators.profiling import correlation_matrix, correlations_with, numeric_profile
from learnlytics.operators.ranking import small_position

# Every numeric column of the house sales (all but the date text), in table order.
NUMERIC_COLUMNS = [
    "id", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
    "waterfront", "view", "condition", "grade", "sqft_above", "sqft_basement",
    "yr_built", "yr_renovated", "zipcode", "lat", "long", "sqft_living15", "sqft_lot15",
]

# Columns correlated with price (price itself included).
PRICE_CORRELATION_COLUMNS = [
    "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
    "sqft_above", "sqft_basement", "yr_built", "sqft_living15", "sqft_lot15",
]

# Columns of the square correlation matrix.
MATRIX_COLUMNS = ["price", "bedrooms", "bathrooms", "sqft_living", "floors", "sqft_above", "sqft_basement"]


def house_profile(houses: DataFrame) -> DataFrame:
    """column_name, n, mean, stddev, min_value, max_value for every numeric column."""
    return numeric_profile(houses, NUMERIC_COLUMNS)


def price_correlations(houses: DataFrame) -> DataFrame:
    """column_name, corr: Pearson correlation of price with each listed column."""
    return correlations_with(houses, "price", PRICE_CORRELATION_COLUMNS)


def house_correlation_matrix(houses: DataFrame) -> DataFrame:
    """col_a, col_b, corr for every ordered pair of the matrix columns."""
    return correlation_matrix(houses, MATRIX_COLUMNS)


def zipcode_prices(houses: DataFrame) -> DataFrame:
    """Zipcodes by median sale price: rank, zipcode, sales, median_price, price_per_sqft, market_ratio.

    Medians are exact. ``market_ratio`` compares that of the zipcode with that of
    all sales. There is one row per zipcode, few enough to be numbered in one task.
    """
    market = exact_median(houses, [], "price").first()
    sums = houses.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("sales"),
        F.try_divide(F.sum(F.col("price").cast("double")), F.sum("sqft_living")).alias("price_per_sqft"),
    )
    medians = exact_median(houses, ["zipcode"], "price").withColumnsRenamed({"zipcode": "zip", "median": "median_price"})
    found = sums.join(medians, F.col("zipcode").eqNullSafe(F.col("zip")), "left")
    ratio = F.try_divide("median_price", F.lit(market["median"] if market else None).cast("double"))
    ranked = small_position(found.withColumn("market_ratio", ratio), [F.col("median_price").desc(), F.col("zipcode").asc()])
    return ranked.select(
        F.col("rank").cast("int"), F.col("zipcode").cast("int"), "sales", "median_price", "price_per_sqft", "market_ratio"
    )


# Reference SQL (DuckDB dialect).

HOUSE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min_value, "
    f"max({c})::DOUBLE AS max_value FROM house_sales"
    for c in NUMERIC_COLUMNS
)


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN stddev_samp({a}::DOUBLE) > 0 THEN 1.0 END"
    return f"corr({a}::DOUBLE, {b}::DOUBLE)"


HOUSE_PRICE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_corr_sql('price', c)} AS corr FROM house_sales"
    for c in PRICE_CORRELATION_COLUMNS
)

HOUSE_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS corr FROM house_sales"
    for a in MATRIX_COLUMNS
    for b in MATRIX_COLUMNS
)
