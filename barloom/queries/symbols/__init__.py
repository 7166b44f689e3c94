"""Queries on the symbol master and the ticker list."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.periods import previous_month_end
from barloom.markets import UNITED_STATES
from barloom.operators import master
from barloom.operators.resample import HISTORY_START
from barloom.queries import common
from barloom.queries.common import RUN_DAY
from barloom.sources.prices import EXAMPLE_CHART_ENDPOINT, plan_requests
from barloom.sources.tables import load_table


def universe_scan(
    spark: SparkSession, data_dir: str, country: str = UNITED_STATES
) -> DataFrame:
    """Load the ticker list as is and assign it to one market."""
    return master.select_ticker_universe(
        load_table(spark, data_dir, "ticker_list"), "ticker", country
    )


def master_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union three sheets with different column layouts into one symbol master."""
    return common.master(spark, data_dir)


def active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series marked active in the symbol master."""
    return master.active_series(common.master(spark, data_dir))


def ticker_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's file stem to identify file name collisions."""
    return master.ticker_file_keys(common.master(spark, data_dir))


def resolve_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed symbol's market and download eligibility."""
    symbols = load_table(spark, data_dir, "ticker_list")
    return master.resolve_symbols(symbols, common.master(spark, data_dir))


def request_plan(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    endpoint: str = EXAMPLE_CHART_ENDPOINT,
) -> DataFrame:
    """Build one chart request per active ticker for its history through the previous month end."""
    eligible_series = master.requestable_series(common.master(spark, data_dir))
    return plan_requests(
        eligible_series, HISTORY_START, previous_month_end(run_day), endpoint
    )
