"""Pre-load data quality checks for download completeness, freshness and bar validity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.operators import coverage
from barloom.operators.revisions import revision_history
from barloom.operators.validation import validate_bars
from barloom.plans.reports import store_report
from barloom.sources.csv_tree import NEW_TREE, CsvScan, write_series
from barloom.sources.filesystem import list_names
from barloom.sources.scratch import stage
from barloom.sources.versioned import VersionedTable, overwrite_table


def report_coverage(
    master: DataFrame, scan: CsvScan, output_dir: str, run_date: date
) -> DataFrame:
    """Write and return the monthly ``coverage`` report of expected, downloaded and fresh series."""
    freshness = coverage.series_freshness(scan.tree(NEW_TREE).lines, run_date)
    return store_report(
        coverage.coverage_summary(master, freshness), f"{output_dir}/coverage", run_date
    )


def check_staleness(
    scan: CsvScan, output_dir: str, run_date: date, purged_tree: str | None = None
) -> DataFrame:
    """Write the ``stale`` series report for the new CSV tree and return per-market counts.

    Purging is opt-in: if ``purged_tree`` is set, the fresh series are written to that directory,
    which must be new. The input is never modified.
    """
    if purged_tree is not None and list_names(scan.lines.sparkSession, purged_tree):
        raise FileExistsError(
            f"the purged tree needs a new folder, but {purged_tree} is in use"
        )
    snapshot = (
        scan.tree(NEW_TREE) if purged_tree is None else scan.tree(NEW_TREE).staged()
    )
    freshness = stage(coverage.series_freshness(snapshot.lines, run_date))
    store_report(
        freshness.filter(~col("fresh")).drop("fresh"), f"{output_dir}/stale", run_date
    )
    if purged_tree is not None:
        fresh_bars = stage(coverage.purge_stale(snapshot.bars(), freshness))
        write_series(fresh_bars, purged_tree, order=["line_no"])
    return coverage.freshness_counts(freshness)


def validate_and_store_bars(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Validate each distinct bar and return the failures with their ``reason``.

    Writes the ``bars`` table in a single pass, partitioned into ``passed`` and ``failed``.
    """
    partition_expr = "if(reason IS NULL, 'passed', 'failed')"
    table = VersionedTable(
        deliveries.sparkSession, f"{output_dir}/bars", partition_expr
    )
    table.write(validate_bars(deliveries.distinct()))
    return table.read(["failed"])


def record_revisions(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``close_versions``: every version of each close with its validity period."""
    return overwrite_table(revision_history(deliveries), f"{output_dir}/close_versions")
