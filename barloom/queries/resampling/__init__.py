"""Queries that filter daily bars and resample them to monthly bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.cells import nullify_non_finite_prices
from barloom.operators import resample
from barloom.queries.common import RUN_DAY
from barloom.schemas import BAR_VALUES, PRICE_KEY
from barloom.sources.tables import load_table

_SAMPLE_COLUMNS = [*PRICE_KEY, "source_date", "country", *BAR_VALUES]


def min_history_gate(
    spark: SparkSession, data_dir: str, min_bars: int = resample.MIN_BARS
) -> DataFrame:
    """Return the latest version of each bar for tickers with at least ``min_bars`` bars."""
    bars = resample.latest_deliveries(load_table(spark, data_dir, "daily_bars"))
    return resample.filter_min_history(bars, min_bars)


def closed_period_bars(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the bars from closed months for tickers with enough history in those months."""
    closed_bars = resample.filter_closed_period(
        load_table(spark, data_dir, "daily_bars"), run_day
    )
    return resample.filter_min_history(resample.latest_deliveries(closed_bars))


def month_end_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample daily bars as of each calendar month end, forward-filling gaps."""
    sampled = resample.month_end_asof(
        load_table(spark, data_dir, "daily_bars"), tie_break="bar_id"
    )
    return nullify_non_finite_prices(sampled.select(_SAMPLE_COLUMNS))


def month_end_last_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's last daily bar that has a close, dated at the calendar month end."""
    bars = resample.latest_deliveries(load_table(spark, data_dir, "daily_bars"))
    return resample.month_end_last_valid(bars).select(_SAMPLE_COLUMNS)


def last_trading_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored row for each ticker's last trading day of each month."""
    return resample.last_trading_day_rows(load_table(spark, data_dir, "stock_data"))


def monthly_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into monthly OHLCV bars with each month's range and total volume."""
    bars = resample.latest_deliveries(load_table(spark, data_dir, "daily_bars"))
    return resample.monthly_ohlcv(bars)
