"""Rank monthly changes. Every sort uses a total order, so results never depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, explode, lit, when

from barloom.functions.cells import two_decimals
from barloom.operators.keyed import first_n_per_key, with_global_row_number
from barloom.operators.master import distinct_tickers
from barloom.operators.monthly import PCT, monthly_change

MARKET_MONTH = ["country", "month_start_date"]


def round_for_ranking(column: str) -> Column:
    """Round to six decimals so that floating-point noise doesn't break ties."""
    return F.round(column, 6)


def top_movers(monthly: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` largest percentage changes per market and month, with their ``rank``."""
    non_null = monthly.filter(col(PCT).isNotNull())
    return first_n_per_key(
        non_null, MARKET_MONTH, [round_for_ranking(PCT).desc(), "ticker"], n
    )


def best_and_worst(monthly: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` best and ``n`` worst tickers per market and month in a single pass."""
    changes = monthly.filter(col(PCT).isNotNull()).select(
        *MARKET_MONTH, "ticker", PCT, round_for_ranking(PCT).alias("rounded")
    )
    changes = changes.withColumn("side", explode(lit(["best", "worst"])))
    sort_key = when(col("side") == "best", -col("rounded")).otherwise(col("rounded"))
    ranked = first_n_per_key(changes, [*MARKET_MONTH, "side"], [sort_key, "ticker"], n)
    return ranked.select(*MARKET_MONTH, "side", "rank", "ticker", PCT)


def latest_months(
    prices: DataFrame, n: int, symbols: DataFrame | None = None
) -> DataFrame:
    """Return the ``n`` latest monthly changes per ticker, with ``recency`` 1 for the latest.

    If given, ``symbols`` filters the tickers before aggregation.
    """
    if symbols is not None:
        prices = prices.join(distinct_tickers(symbols), "ticker", "semi")
    return first_n_per_key(
        monthly_change(prices), ["ticker"], [desc("month_start_date")], n, "recency"
    )


def argmax_row(df: DataFrame, measure: str, date_column: str = "date") -> DataFrame:
    """Return the ticker, date and value of the maximum ``measure``; break ties by ticker, date."""
    return (
        df.filter(col(measure).isNotNull())
        .select(
            "ticker", date_column, measure, round_for_ranking(measure).alias("rounded")
        )
        .orderBy(desc("rounded"), "ticker", date_column)
        .limit(1)
        .select(
            lit(measure).alias("measure"),
            "ticker",
            col(date_column).alias("date"),
            col(measure).cast("double").alias("value"),
        )
    )


def ranking_series(
    df: DataFrame, name_column: str, measure: str, unit: str = "%"
) -> DataFrame:
    """Rank rows by descending non-null ``measure``, with a direction and label for a bar chart."""
    values = df.select(name_column, col(measure).cast("double").alias("value")).dropna(
        subset="value"
    )
    rounded = values.withColumn("rounded", round_for_ranking("value"))
    return with_global_row_number(rounded, [desc("rounded"), name_column]).select(
        name_column,
        "position",
        "value",
        (col("value") > 0).alias("is_up"),
        concat(two_decimals(col("value")), lit(unit)).alias("label"),
    )
