"""Aggregate statistics across tickers and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
    xxhash64,
    year,
)

from barloom.functions.periods import month_start
from barloom.operators.keyed import group_medians, with_global_row_number, salted_join
from barloom.operators.monthly import PCT
from barloom.operators.rankings import MARKET_MONTH

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def market_breadth(monthly: DataFrame) -> DataFrame:
    """Count rising, falling and flat tickers per market and month, with the exact median change."""
    sort_columns = [*MARKET_MONTH, PCT, "ticker"]
    numbered = with_global_row_number(monthly.select(sort_columns), sort_columns)
    change = col(PCT)
    counts = numbered.groupBy(MARKET_MONTH).agg(
        count("*").alias("tickers"),
        count_if(change > 0).alias("rising"),
        count_if(change < 0).alias("falling"),
        count_if(change == 0).alias("flat"),
        count_if(change.isNull()).alias("unknown"),
    )
    medians = group_medians(numbered, MARKET_MONTH, PCT).withColumnRenamed(
        "median", "median_pct"
    )
    return counts.join(medians, MARKET_MONTH, "left")


def market_beta(monthly: DataFrame, min_months: int = 12) -> DataFrame:
    """Regress each ticker's monthly change on its market's median change using least squares."""
    changes = monthly.filter(col(PCT).isNotNull()).select(*MARKET_MONTH, "ticker", PCT)
    numbered = with_global_row_number(changes, [*MARKET_MONTH, PCT, "ticker"])
    medians = group_medians(numbered, MARKET_MONTH, PCT)
    observations = salted_join(
        numbered, medians, MARKET_MONTH, "inner", spread_by=["ticker"]
    )
    x, y = col("median"), col(PCT)
    fits = observations.groupBy("ticker").agg(
        count("*").alias("months"),
        regr_slope(y, x).alias("beta"),
        regr_intercept(y, x).alias("alpha"),
        when(F.min(y) < F.max(y), regr_r2(y, x)).alias("r_squared"),
        (F.round(F.min(x), 6) < F.round(F.max(x), 6)).alias("market_moved"),
    )
    return fits.filter((col("months") >= min_months) & col("market_moved")).drop(
        "market_moved"
    )


def yearly_performance(monthly: DataFrame) -> DataFrame:
    """Compute each ticker's yearly change and maximum drawdown from any earlier month-end peak."""
    close = col("monthly_close")
    peak = col("peak")
    ticker_window = Window.partitionBy("ticker").orderBy("month_start_date")
    yearly = (
        monthly.filter(close > 0)
        .withColumn(
            "peak",
            F.max(close).over(ticker_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("ticker", year("month_start_date").alias("year"))
        .agg(
            count("*").alias("months"),
            max_by(close, "month_start_date").alias("year_close"),
            F.max(100 * (peak - close) / peak).alias("max_drawdown_pct"),
        )
    )
    prev_close = lag("year_close").over(Window.partitionBy("ticker").orderBy("year"))
    change = (100 * (col("year_close") - prev_close) / prev_close).alias("change_pct")
    return yearly.select(
        "ticker", "year", "months", "year_close", change, "max_drawdown_pct"
    )


def approx_ticker_coverage(prices: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct tickers with a close per market, by month, year and overall (``all``).

    The table is read once into a HyperLogLog sketch per month; years and totals merge those
    sketches. The standard error is 1.04 / sqrt(2 ** precision), 0.8% by default.
    """
    monthly_sketches = (
        prices.filter(col("close").isNotNull())
        .groupBy("country", month_start("date").alias("month"))
        .agg(
            hll_sketch_agg(xxhash64("ticker"), precision).alias("sketch"),
            count("*").alias("bars"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("country", "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("tickers"),
            F.sum("bars").alias("bars"),
        )
    )


def approx_change_quantiles(monthly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of monthly changes per market and year, within ``n / accuracy`` ranks."""
    quantiles = (
        monthly.filter(col(PCT).isNotNull())
        .groupBy("country", year("month_start_date").alias("year"))
        .agg(
            count("*").alias("n"),
            percentile_approx(PCT, list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    estimates = (col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES))
    return quantiles.select("country", "year", "n", *estimates)
