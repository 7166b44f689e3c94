"""Month-over-month price changes, with filters and joins for the price and monthly tables.

A month's close is its last non-null ``close``, whether from a daily or a month-end row. It is
compared with the ticker's previous available month, even across gaps and changes of market.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit, max_by, struct, when

from barloom.functions.periods import month_start
from barloom.operators.resample import last_trading_day_rows

MONTH_KEY = ["ticker", "month_start_date"]
PCT = "monthly_change_pct"

_CHANGE_AMOUNT = "monthly_close - prev_monthly_close AS monthly_change_amt"
_CHANGE_PCT = f"try_divide(100 * (monthly_close - prev_monthly_close), prev_monthly_close) AS {PCT}"

# Shared by the DataFrame API and the catalog view. Each month's closing row is selected map-side,
# so only monthly rows are shuffled.
MONTHLY_CHANGE_QUERY = f"""
WITH closes AS (
    SELECT ticker, date, trunc(date, 'month') AS month_start_date, country, close
    FROM {{prices}}
    WHERE close IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, month_start_date ORDER BY date DESC) AS age
    FROM closes
), months AS (
    SELECT ticker, month_start_date, country, CAST(close AS DOUBLE) AS monthly_close
    FROM ranked
    WHERE age = 1
), paired AS (
    SELECT *, lag(monthly_close) OVER (PARTITION BY ticker ORDER BY month_start_date)
              AS prev_monthly_close
    FROM months
)
SELECT *, {_CHANGE_AMOUNT}, {_CHANGE_PCT} FROM paired
"""


def monthly_change(prices: DataFrame) -> DataFrame:
    """Compute each ticker's close, previous close and change for every month that has a close."""
    closes = prices.select("ticker", "country", "date", "close")
    return prices.sparkSession.sql(MONTHLY_CHANGE_QUERY, prices=closes)


def change_in_month(prices: DataFrame, month: date) -> DataFrame:
    """Return the ``monthly_change`` rows for one month without computing the other months.

    Only two closes per ticker are needed: the last in the month and the last before it. The full
    history is reduced to those by map-side aggregation, and later dates are not read.
    """
    first_day = lit(month.replace(day=1))
    is_in_month = col("date") >= first_day
    closes = (
        prices.filter(col("close").isNotNull() & (col("date") <= last_day(first_day)))
        .groupBy("ticker", "country", is_in_month.alias("within"))
        .agg(
            F.max("date").alias("date"),
            max_by("close", "date").cast("double").alias("close"),
        )
    )
    close_pairs = closes.groupBy("ticker").agg(
        month_start(F.max("date")).alias("month_start_date"),
        max_by("country", "date").alias("country"),
        max_by("close", "date").alias("monthly_close"),
        max_by("close", when(~is_in_month, col("date"))).alias("prev_monthly_close"),
    )
    return with_change(close_pairs.filter(col("month_start_date") == first_day))


def with_change(close_pairs: DataFrame) -> DataFrame:
    """Add the change from ``prev_monthly_close`` to ``monthly_close``, in amount and percent."""
    return close_pairs.selectExpr("*", _CHANGE_AMOUNT, _CHANGE_PCT)


def slice_series(
    df: DataFrame,
    tickers: Sequence[str] | None = None,
    country: str | None = None,
    year: int | None = None,
    month_number: int | None = None,
    month: date | None = None,
) -> DataFrame:
    """Filter the price table or the monthly changes; every condition is optional.

    ``year`` and ``month`` become date ranges, which allows predicate pushdown to Parquet scans.
    """
    date_column = col("date" if "date" in df.columns else "month_start_date")
    if tickers is not None:
        df = df.filter(col("ticker").isin(list(tickers)))
    if country is not None:
        df = df.filter(col("country") == country)
    if year is not None:
        df = df.filter(date_column.between(date(year, 1, 1), date(year, 12, 31)))
    if month_number is not None:
        df = df.filter(F.month(date_column) == month_number)
    if month is not None:
        df = df.filter(date_column.between(month.replace(day=1), last_day(lit(month))))
    return df


def daily_monthly_join(prices: DataFrame, monthly: DataFrame) -> DataFrame:
    """Join each bar to its month's close and change. Each join key has at most 31 bars."""
    bars = prices.select(
        "ticker", "date", "close", month_start("date").alias("month_start_date")
    )
    return bars.join(monthly, MONTH_KEY).select(*bars.columns, "monthly_close", PCT)


def month_end_close_with_change(
    prices: DataFrame, year: int, ticker: str | None = None
) -> DataFrame:
    """Return the close on the last stored day of each month of ``year``, with the monthly change."""
    filtered = slice_series(prices, tickers=None if ticker is None else [ticker])
    month_ends = last_trading_day_rows(slice_series(filtered, year=year))
    monthly = monthly_change(filtered.filter(col("date") <= date(year, 12, 31)))
    joined = daily_monthly_join(month_ends, slice_series(monthly, year=year))
    return joined.select("ticker", "date", "close", PCT)


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two monthly tables, returning the ``inserted``, ``removed`` and ``updated`` rows."""

    def pack_values(monthly: DataFrame, alias: str) -> DataFrame:
        values = struct("country", "monthly_close", "prev_monthly_close", PCT)
        return monthly.select(*MONTH_KEY, values.alias(alias))

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "removed")
        .otherwise("updated")
    )
    joined = pack_values(before, "old").join(
        pack_values(after, "new"), MONTH_KEY, "full"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *MONTH_KEY,
        change_type.alias("change"),
        old["monthly_close"].alias("old_close"),
        new["monthly_close"].alias("new_close"),
        old[PCT].alias("old_pct"),
        new[PCT].alias("new_pct"),
    )
