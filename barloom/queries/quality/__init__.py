"""Queries that compare snapshots and check price freshness, coverage and validity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.cells import cast_and_filter_numeric
from barloom.functions.periods import previous_month_end
from barloom.markets import SERIES_KEY
from barloom.operators import compare, coverage, validation
from barloom.operators.keyed import latest_per_key
from barloom.operators.monthly import monthly_change
from barloom.operators.resample import latest_deliveries
from barloom.plans import checks
from barloom.plans.mending import backfill_bars
from barloom.queries import common
from barloom.queries.common import RUN_DAY
from barloom.schemas import BAR_VALUES, PRICE_KEY
from barloom.sources.csv_tree import NEW_TREE, OLD_TREE, locate_files
from barloom.sources.filesystem import unique_path
from barloom.sources.payloads import check_payloads, payload_bars
from barloom.sources.scratch import stage
from barloom.sources.tables import load_table
from barloom.sources.versioned import read_stored_table, overwrite_table


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse snapshot strings into typed dates and prices so they can be compared by value."""
    normalized = compare.normalize_lines(load_table(spark, data_dir, "snapshot_rows"))
    return normalized.select("snapshot", *compare.LINE_COLUMNS)


def numeric_coerce(
    spark: SparkSession, data_dir: str, column: str = "close"
) -> DataFrame:
    """Cast a snapshot string column to a number, dropping non-numeric rows."""
    raw_df = load_table(spark, data_dir, "snapshot_rows")
    return cast_and_filter_numeric(
        raw_df.select("snapshot", *SERIES_KEY, "line_no", column), column
    )


def common_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series present in both snapshots, with their row counts in each."""
    return compare.find_common_series(*common.load_snapshots(spark, data_dir))


def universe_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers added to or removed from each market between the two snapshots."""
    return compare.find_universe_drift(*common.load_snapshots(spark, data_dir))


def changed_rows(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the rows in the new snapshot that have no exact match in the old one."""
    return compare.changed_rows(
        *common.load_snapshots(spark, data_dir, compare.LINE_COLUMNS), run_day
    )


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    tolerance: float = compare.TOLERANCE,
    ticker: str | None = None,
) -> DataFrame:
    """Return the dates where the new snapshot adds a row or changes one beyond the tolerance."""
    new_df, old_df = common.load_snapshots(
        spark, data_dir, compare.LINE_COLUMNS, ticker
    )
    return compare.snapshot_diff(new_df, old_df, run_day, tolerance)


def flag_tickers(spark: SparkSession, data_dir: str, threshold: int = 1) -> DataFrame:
    """Flag the series whose history changed in at least ``threshold`` rows."""
    return compare.flag_series(snapshot_diff(spark, data_dir), threshold)


def flagged_diff_rows(
    spark: SparkSession, data_dir: str, threshold: int = 3
) -> DataFrame:
    """Return the diff rows of flagged series; the default suits snapshots three months apart."""
    return compare.flagged_diff_rows(stage(snapshot_diff(spark, data_dir)), threshold)


def qc_summary(spark: SparkSession, data_dir: str, threshold: int = 1) -> DataFrame:
    """Count the added, removed, compared and flagged series per market."""
    new_df, old_df = common.load_snapshots(spark, data_dir, compare.LINE_COLUMNS)
    line_counts = compare.count_series_lines(new_df, old_df)
    diff = compare.snapshot_diff(new_df, old_df, RUN_DAY)
    return compare.summarize_verdicts(
        compare.classify_series(line_counts, diff, threshold)
    )


def split_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series whose full history was rescaled by one factor, implying a split, not bad data."""
    return compare.split_restatements(*common.load_snapshots(spark, data_dir))


def ticker_freshness(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each series' latest date in the new snapshot and whether it is the expected date."""
    return _load_freshness(spark, data_dir, run_day).drop("dated_rows")


def freshness_counts(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Count the stale series and rows per market in the new snapshot."""
    return coverage.freshness_counts(_load_freshness(spark, data_dir, run_day))


def coverage_summary(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Compare expected tickers with the new snapshot's present and fresh series, per market."""
    freshness = _load_freshness(spark, data_dir, run_day)
    return coverage.coverage_summary(common.master(spark, data_dir), freshness)


def purge_stale(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return the new snapshot with stale series removed."""
    new_df, _ = common.load_snapshots(spark, data_dir)
    return coverage.purge_stale(
        new_df.select(compare.LINE_COLUMNS), coverage.series_freshness(new_df, run_day)
    )


def coverage_report_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Write the monthly report of active, downloaded and fresh ticker counts.

    ``barloom coverage`` runs the same job on a directory.
    """
    output = common.resolve_output_folder(spark, output, "coverage")
    master = common.master(spark, data_dir)
    scan = common.scan_csv_trees(spark, data_dir, NEW_TREE)
    report = checks.report_coverage(master, scan, output, run_day)
    return report.select(
        "country", "report_month", "active", "threshold", "downloaded", "fresh"
    )


def stale_purge_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """List the series that don't end on the previous month end, and write a tree without them.

    ``barloom stale`` runs the same job on a directory, and purges only with ``--purge-to``.
    """
    output = common.resolve_output_folder(spark, output, "purge")
    scan = common.scan_csv_trees(spark, data_dir, NEW_TREE)
    counts = checks.check_staleness(
        scan, output, run_day, unique_path(output, "purged")
    )
    return counts.withColumnsRenamed(
        {"fresh_rows": "rows_kept", "stale_rows": "rows_removed"}
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Reconcile files with the master to find missing or stale tickers and unexpected files."""
    lines = common.scan_csv_trees(spark, data_dir, NEW_TREE).tree(NEW_TREE).lines
    freshness = coverage.series_freshness(lines, run_day)
    return coverage.coverage_gaps(common.master(spark, data_dir), freshness, run_day)


def trading_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each series, for planning backfills."""
    return coverage.trading_day_gaps(load_table(spark, data_dir, "daily_bars"))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ticker's latest daily closes between the primary and fallback sources."""
    primary = latest_deliveries(load_table(spark, data_dir, "daily_bars"))
    checked_payloads = check_payloads(load_table(spark, data_dir, "chart_payloads"))
    parsed_bars = payload_bars(checked_payloads, keep=["ticker", "payload_id"])
    fallback = latest_per_key(parsed_bars, PRICE_KEY, "payload_id", "position")
    return validation.reconcile_closes(primary, fallback)


def bar_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid bars separately before a load; return invalid bars with reasons."""
    output = common.resolve_output_folder(spark, output, "validation")
    invalid_bars = checks.validate_and_store_bars(
        load_table(spark, data_dir, "daily_bars"), output
    )
    return invalid_bars.select("bar_id", *PRICE_KEY, "reason")


def bar_backfill_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing or invalid primary bars from the fallback source; return the filled days."""
    output = common.resolve_output_folder(spark, output, "backfill")
    payloads = load_table(spark, data_dir, "chart_payloads")
    return backfill_bars(load_table(spark, data_dir, "daily_bars"), payloads, output)


def bar_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every version of each daily close, so that past reports can be reproduced."""
    output = common.resolve_output_folder(spark, output, "revisions")
    return checks.record_revisions(load_table(spark, data_dir, "daily_bars"), output)


def price_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: float = 6.0
) -> DataFrame:
    """Detect outliers in each ticker's daily price moves, such as misplaced decimal points."""
    bars = latest_deliveries(load_table(spark, data_dir, "daily_bars"))
    return validation.price_anomalies(bars, cutoff=cutoff)


def _load_freshness(spark: SparkSession, data_dir: str, run_day: date) -> DataFrame:
    new_df, _ = common.load_snapshots(spark, data_dir)
    return coverage.series_freshness(new_df, run_day)
