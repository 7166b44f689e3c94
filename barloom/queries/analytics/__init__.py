"""Queries on the price table and its monthly changes."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barloom.functions.periods import previous_month_end
from barloom.markets import CANADA, CHINA, SERIES_KEY, UNITED_STATES
from barloom.operators import market_stats, monthly, rankings
from barloom.operators.compare import flag_series, snapshot_diff
from barloom.operators.coverage import series_freshness
from barloom.operators.master import active_series
from barloom.operators.monthly import MONTH_KEY, PCT
from barloom.queries import common
from barloom.queries.common import LAST_MONTH, RUN_DAY
from barloom.sources.tables import load_table


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's month-over-month change without registering a table or view."""
    return monthly.monthly_change(_load_prices(spark, data_dir))


def slice_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three slices: two tickers in one month, a market in one year, a market's Octobers."""
    prices = _load_prices(spark, data_dir)
    monthly_closes = monthly.monthly_change(prices).withColumnsRenamed(
        {"month_start_date": "date", "monthly_close": "close"}
    )
    slices = {
        "tickers_in_month": monthly.slice_series(
            prices, tickers=["ZQV", "00990001.SZ"], month=date(2025, 9, 1)
        ),
        "market_in_year": monthly.slice_series(prices, country=CANADA, year=2024),
        "month_of_any_year": monthly.slice_series(
            monthly_closes, country=UNITED_STATES, month_number=10
        ),
    }
    labeled_slices = (
        df.select(
            lit(name).alias("slice"), "ticker", "date", col("close").cast("double")
        )
        for name, df in slices.items()
    )
    return reduce(DataFrame.unionByName, labeled_slices)


def daily_monthly_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored bar to its month's close and change."""
    prices = _load_prices(spark, data_dir)
    return monthly.daily_monthly_join(prices, monthly.monthly_change(prices))


def month_end_close_with_change(
    spark: SparkSession,
    data_dir: str,
    year: int = RUN_DAY.year,
    ticker: str | None = None,
) -> DataFrame:
    """Return the last available close and the monthly change for each month of ``year``."""
    return monthly.month_end_close_with_change(
        _load_prices(spark, data_dir), year, ticker
    )


def latest_n_months(
    spark: SparkSession, data_dir: str, ticker: str = "00990001.SZ", n: int = 6
) -> DataFrame:
    """Return the latest ``n`` monthly changes for one ticker."""
    series = monthly.slice_series(_load_prices(spark, data_dir), tickers=[ticker])
    return rankings.latest_months(series, n).select(
        *MONTH_KEY, "recency", "monthly_close", PCT
    )


def latest_n_per_ticker(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the latest ``n`` monthly changes for each ticker in the ticker list."""
    symbols = load_table(spark, data_dir, "ticker_list")
    latest = rankings.latest_months(_load_prices(spark, data_dir), n, symbols)
    return latest.select(*MONTH_KEY, "recency", PCT)


def top_movers(
    spark: SparkSession,
    data_dir: str,
    country: str = CHINA,
    month: date = LAST_MONTH,
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` percentage gainers for one market and month."""
    changes = monthly.change_in_month(_load_prices(spark, data_dir), month)
    top_gainers = rankings.top_movers(monthly.slice_series(changes, country=country), n)
    return top_gainers.select(
        "rank", *MONTH_KEY, "monthly_close", "prev_monthly_close", PCT
    )


def top_movers_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the best- and worst-performing tickers per market and month."""
    return rankings.best_and_worst(monthly_change(spark, data_dir), n)


def trusted_top_movers(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY, n: int = 10
) -> DataFrame:
    """Return each market's top gainers among active, fresh and unflagged series."""
    new, old = common.load_snapshots(spark, data_dir)
    eligible_changes = (
        monthly.change_in_month(
            _load_prices(spark, data_dir), previous_month_end(run_day)
        )
        .join(active_series(common.master(spark, data_dir)), SERIES_KEY, "semi")
        .join(series_freshness(new, run_day).filter("fresh"), SERIES_KEY, "semi")
        .join(flag_series(snapshot_diff(new, old, run_day)), SERIES_KEY, "anti")
    )
    return rankings.top_movers(eligible_changes, n).select(
        "country", "rank", "ticker", "monthly_close", PCT
    )


def argmax_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker and date of the highest close and of the highest monthly gain."""
    highest_close = rankings.argmax_row(_load_prices(spark, data_dir), "close")
    highest_gain = rankings.argmax_row(
        monthly_change(spark, data_dir), PCT, "month_start_date"
    )
    return highest_close.unionByName(highest_gain)


def ranking_series(
    spark: SparkSession, data_dir: str, month: date = LAST_MONTH
) -> DataFrame:
    """Rank all tickers by one month's change, adding a direction and label for a bar chart."""
    changes = monthly.change_in_month(_load_prices(spark, data_dir), month)
    return rankings.ranking_series(changes, "ticker", PCT)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advancing and declining ticker counts and the median change per market and month."""
    return market_stats.market_breadth(monthly_change(spark, data_dir))


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's yearly change and maximum drawdown, based on month-end closes."""
    return market_stats.yearly_performance(monthly_change(spark, data_dir))


def market_beta_fit(
    spark: SparkSession, data_dir: str, min_months: int = 12
) -> DataFrame:
    """Estimate each ticker's beta against its market from monthly changes."""
    return market_stats.market_beta(monthly_change(spark, data_dir), min_months)


def approx_ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers with prices per market by month, year and overall."""
    return market_stats.approx_ticker_coverage(_load_prices(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly change quantiles per market and year, to set quality check thresholds."""
    return market_stats.approx_change_quantiles(monthly_change(spark, data_dir))


def _load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stock_data")
