"""Queries that fetch prices and parse provider responses."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barloom.functions.periods import EPOCH
from barloom.markets import SERIES_KEY
from barloom.operators.fetch import BOTH, PRIMARY, SCHEDULES
from barloom.operators.master import distinct_tickers
from barloom.plans import download
from barloom.queries import common
from barloom.queries.common import RUN_DAY
from barloom.schemas import BAR_VALUES
from barloom.session import run_concurrently
from barloom.sources.csv_tree import NEW_TREE
from barloom.sources.payloads import check_payloads, payload_bars
from barloom.sources.tables import load_table


def daily_download_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_day: date = RUN_DAY,
    start: date = EPOCH,
) -> DataFrame:
    """Download every listed ticker's daily history into a CSV tree and record failures."""
    output = common.resolve_output_folder(spark, output, "daily-download")
    symbols = load_table(spark, data_dir, "ticker_list")
    source = common.recorded_fetcher(spark, data_dir).primary
    return download.download_daily(
        symbols, source, f"{output}/{NEW_TREE}", output, run_day, start
    )


def symbol_download_job(
    spark: SparkSession, data_dir: str, output: str | None = None, mode: str = BOTH
) -> DataFrame:
    """Download the active symbols in the ticker list and write their month-end rows by market."""
    output = common.resolve_output_folder(spark, output, "symbol-download")
    return download.download_symbols(
        load_table(spark, data_dir, "ticker_list"),
        common.master(spark, data_dir),
        common.recorded_fetcher(spark, data_dir, mode),
        f"{output}/{NEW_TREE}",
        output,
    )


def payload_ingest_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert raw JSON payloads to a month-end CSV snapshot, quarantining invalid payloads."""
    output = common.resolve_output_folder(spark, output, "payload-ingest")
    payloads = load_table(spark, data_dir, "chart_payloads")
    return download.ingest_payloads(payloads, f"{output}/{NEW_TREE}", output)


def fetch_daily_bars(
    spark: SparkSession, data_dir: str, mode: str = PRIMARY
) -> DataFrame:
    """Fetch daily bars for every listed ticker."""
    fetcher = common.recorded_fetcher(spark, data_dir, mode)
    return fetcher.bars(
        fetcher.fetch(distinct_tickers(load_table(spark, data_dir, "ticker_list")))
    )


def fetch_with_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each listed ticker's final status in every fetch mode: primary, fallback and both."""
    output = common.resolve_output_folder(spark, output, "fetch")
    symbols = load_table(spark, data_dir, "ticker_list")
    fetcher = common.recorded_fetcher(spark, data_dir)

    def fetch_with_mode(mode: str) -> DataFrame:
        mode_fetcher = replace(fetcher, schedule=SCHEDULES[mode])
        statuses = download.fetch_and_store(symbols, mode_fetcher, f"{output}/{mode}")
        return statuses.withColumn("mode", lit(mode))

    statuses = run_concurrently(
        spark, *(partial(fetch_with_mode, mode) for mode in SCHEDULES)
    )
    return reduce(DataFrame.unionByName, statuses).select(
        "ticker", "mode", "status", "source", "attempts", "bar_count"
    )


def payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed validation check for each raw JSON payload, or ``ok``."""
    validated = check_payloads(load_table(spark, data_dir, "chart_payloads"))
    return validated.select("payload_id", "ticker", "status", "bar_count")


def chart_json_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel arrays of each valid JSON payload into daily bars."""
    validated = check_payloads(load_table(spark, data_dir, "chart_payloads"))
    bars = payload_bars(validated, keep=["payload_id", *SERIES_KEY])
    return bars.select("payload_id", "position", *SERIES_KEY, "date", *BAR_VALUES)
