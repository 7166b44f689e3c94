"""Queries on ticker failure ledgers, retries and failure history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.periods import with_reporting_period
from barloom.markets import SERIES_KEY
from barloom.operators import failures, master
from barloom.operators.fetch import FALLBACK
from barloom.operators.keyed import with_global_row_number
from barloom.plans import retry
from barloom.queries import common
from barloom.queries.common import RUN_DAY
from barloom.sources.csv_tree import NEW_TREE
from barloom.sources.payloads import check_payloads
from barloom.sources.scratch import stage
from barloom.sources.tables import load_table


def retry_failed_job(
    spark: SparkSession, data_dir: str, output: str | None = None, mode: str = FALLBACK
) -> DataFrame:
    """Retry the tickers in the failure ledgers, store recovered data and rewrite the ledgers."""
    output = common.resolve_output_folder(spark, output, "retry")
    ledgers = load_table(spark, data_dir, "failure_ledgers")
    fetcher = common.recorded_fetcher(spark, data_dir, mode)
    return retry.retry_failed(ledgers, fetcher, f"{output}/{NEW_TREE}", output)


def retry_progress(
    spark: SparkSession, data_dir: str, mode: str = FALLBACK
) -> DataFrame:
    """Count recoveries per retry round and market, to show whether more retries are worthwhile."""
    ledgers = load_table(spark, data_dir, "failure_ledgers")
    fetcher = common.recorded_fetcher(spark, data_dir, mode)
    return retry.retry_progress(retry.dry_run_retry(ledgers, fetcher))


def faillist_append_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Append the ledgers' tickers, with their master attributes, to the fail-list history."""
    output = common.resolve_output_folder(spark, output, "fail-list")
    return retry.append_fail_list(
        load_table(spark, data_dir, "failure_ledgers"),
        common.master(spark, data_dir),
        f"{output}/fail_list",
        run_day,
        start_from=load_table(spark, data_dir, "faillist_history"),
    )


def failure_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both sources' errors by cause and market to distinguish outages from delistings."""
    checked_payloads = check_payloads(load_table(spark, data_dir, "chart_payloads"))
    return failures.failure_causes(
        load_table(spark, data_dir, "provider_calls"), checked_payloads
    )


def chronic_failures(
    spark: SparkSession, data_dir: str, min_streak: int = 3
) -> DataFrame:
    """Return tickers that fail in consecutive months, with their active status in the master."""
    history = load_table(spark, data_dir, "faillist_history")
    return failures.chronic_failures(
        history, common.master(spark, data_dir), min_streak
    )


def reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger's reporting month in the formats used by reports and file names."""
    ledgers = load_table(spark, data_dir, "failure_ledgers").select(
        "ledger_id", "written_on"
    )
    return with_reporting_period(ledgers, "written_on").drop("written_on")
