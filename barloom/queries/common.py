"""Defaults and inputs shared across queries."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.operators.compare import normalize_lines
from barloom.operators.fetch import BOTH, SCHEDULES, Fetcher
from barloom.operators.master import unify_master
from barloom.plans.price_table import open_price_table
from barloom.sources.csv_tree import CsvScan, scan_csv
from barloom.sources.prices import RecordedBars, RecordedCharts
from barloom.sources.scratch import scratch_folder, stage
from barloom.sources.tables import load_table, table_path
from barloom.sources.versioned import VersionedTable

RUN_DAY = date(2025, 11, 15)
LAST_MONTH = date(2025, 10, 1)


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if set, otherwise a new scratch folder named after the job."""
    return str(output) if output else scratch_folder(spark, job_name)


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unified symbol master."""
    return unify_master(load_table(spark, data_dir, "symbol_master"))


def load_snapshots(
    spark: SparkSession,
    data_dir: str,
    staged_columns: Sequence[str] = (),
    ticker: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load the typed rows of the new and old snapshots, optionally filtered to one ``ticker``.

    Jobs that read the snapshots repeatedly can pass ``staged_columns`` to parse them only once.
    """
    lines = normalize_lines(load_table(spark, data_dir, "snapshot_rows"))
    if ticker is not None:
        lines = lines.filter(col("ticker") == ticker)
    if staged_columns:
        lines = stage(lines.select("snapshot", *staged_columns))
    return lines.filter(col("snapshot") == "new"), lines.filter(
        col("snapshot") == "old"
    )


def scan_csv_trees(
    spark: SparkSession, data_dir: str, tree_name: str | None = None
) -> CsvScan:
    """Parse the files in both CSV trees, or only in ``tree_name`` if given."""
    files = load_table(spark, data_dir, "bar_files")
    return scan_csv(
        files.filter(col("path").startswith(f"{tree_name}/")) if tree_name else files
    )


def recorded_fetcher(spark: SparkSession, data_dir: str, mode: str = BOTH) -> Fetcher:
    """Build a fetcher that replays recorded calls to both price services."""
    calls, deliveries, payloads = (
        load_table(spark, data_dir, name)
        for name in ("provider_calls", "daily_bars", "chart_payloads")
    )
    return Fetcher(
        RecordedBars(calls, deliveries), RecordedCharts(payloads), SCHEDULES[mode]
    )


def price_table(spark: SparkSession, data_dir: str, output: str) -> VersionedTable:
    """Open the price table under ``output``, seeded from the ``stock_data`` input table."""
    return open_price_table(
        spark, f"{output}/prices", table_path(data_dir, "stock_data")
    )


def database_for(output: str) -> str:
    """Derive a catalog database name from the output folder, so that runs don't share tables."""
    return f"barloom_{hashlib.sha256(output.encode()).hexdigest()[:12]}"
