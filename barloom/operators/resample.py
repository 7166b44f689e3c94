"""Resample daily bars to monthly bars.

Repeated deliveries are first deduplicated on the map side, which reduces the shuffle for heavily
refetched tickers. Downstream windows see at most one row per ticker and calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    last_day,
    lead,
    max_by,
    min_by,
    sequence,
    try_sum,
    when,
)

from barloom.functions.cells import nullify_non_finite_prices
from barloom.functions.periods import month_start, previous_month_end
from barloom.operators.keyed import latest_per_key
from barloom.schemas import PRICE_COLUMNS, PRICE_KEY

# Default start date of a monthly history.
HISTORY_START = date(1970, 2, 1)
# Minimum number of bars for a series to be usable.
MIN_BARS = 2


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by (ticker, date), keeping the highest ``bar_id``; nullify non-finite prices."""
    return nullify_non_finite_prices(
        latest_per_key(deliveries, PRICE_KEY, "bar_id").select(PRICE_COLUMNS)
    )


def filter_min_history(bars: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Drop tickers with too few bars and add ``series_rows``. Expects unique (ticker, date)."""
    with_counts = bars.withColumn(
        "series_rows", count("*").over(Window.partitionBy("ticker"))
    )
    return with_counts.filter(col("series_rows") >= min_bars)


def filter_closed_period(
    bars: DataFrame, run_date: date, start: date = HISTORY_START
) -> DataFrame:
    """Keep bars from ``start`` through the last complete month. Supports predicate pushdown."""
    return bars.filter(col("date").between(start, previous_month_end(run_date)))


def month_end_asof(
    bars: DataFrame, tie_break: str, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return the latest bar as of each calendar month end within a series' date range.

    Months without bars are forward-filled, null values are preserved, and the last month is
    omitted if it ends after the final bar. For bars on the same date, the highest ``tie_break``
    is kept. To avoid a range join, each month's last bar is exploded into the month ends it
    covers. ``source_date`` holds the bar's original date.
    """
    with_month = bars.withColumn("month", month_start("date"))
    last_bars = latest_per_key(with_month, [*keys, "month"], "date", tie_break)
    next_month = lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    final_month = when(col("date") == last_day("date"), col("month"))
    covered_months = sequence("month", "until", expr("INTERVAL 1 MONTH"))
    return (
        last_bars.withColumn("until", coalesce(add_months(next_month, -1), final_month))
        .withColumn("month", explode(covered_months))
        .withColumns({"source_date": col("date"), "date": last_day("month")})
        .select(*bars.columns, "source_date")
    )


def month_end_last_valid(
    bars: DataFrame, order: str = "date", keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return each month's last bar by ``order`` with a non-null close, dated at calendar month end.

    This samples a single bar: high, low and volume are daily values, and ``source_date`` is the
    original date. Missing months are not filled and incomplete months are kept. ``order`` must be
    unique within a series.
    """
    valid_bars = bars.filter(col("close").isNotNull()).withColumn(
        "month_end", last_day("date")
    )
    return (
        latest_per_key(valid_bars, [*keys, "month_end"], order)
        .withColumns({"source_date": col("date"), "date": col("month_end")})
        .select(*bars.columns, "source_date")
    )


def last_trading_day_rows(prices: DataFrame) -> DataFrame:
    """Return the latest row per ticker and month unchanged, even if its close is null."""
    with_month = prices.withColumn("month", month_start("date"))
    return latest_per_key(with_month, ["ticker", "month"], "date").select(
        prices.columns
    )


def monthly_ohlcv(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into monthly OHLCV bars. Expects one bar per ticker and date."""

    def date_if_not_null(price_column: str):
        return when(col(price_column).isNotNull(), col("date"))

    return bars.groupBy("ticker", month_start("date").alias("month_start_date")).agg(
        min_by("open", date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", date_if_not_null("close")).alias("close"),
        try_sum("volume").alias("volume"),
        count("*").alias("trading_days"),
    )
