"""The markets that are tracked. A series is a (country, ticker); ``country`` holds the market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, explode, lit

CHINA = "Shanghai_Shenzhen"
UNITED_STATES = "Snp500_Ru1000"
CANADA = "TSX"

# Market names in the order in which they are searched, loaded and reported.
MARKETS = (CHINA, UNITED_STATES, CANADA)

SERIES_KEY = ["country", "ticker"]


def market_rank() -> Column:
    """Return the 1-based position of a row's market in ``MARKETS``, or 0 if it is not listed."""
    return array_position(lit(list(MARKETS)), col("country"))


def explode_markets() -> Column:
    """Return a ``country`` column that explodes each row into one row per market."""
    return explode(lit(list(MARKETS))).alias("country")


def sum_by_market(df: DataFrame, **measures: Column) -> DataFrame:
    """Sum numeric or boolean ``measures`` per market, zero-filling markets with no rows."""
    values = df.filter(col("country").isin(*MARKETS)).select(
        "country",
        *(measure.cast("long").alias(name) for name, measure in measures.items()),
    )
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode_markets()
    )
    return (
        values.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("country")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))
    )
