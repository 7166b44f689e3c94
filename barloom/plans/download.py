"""Download prices from data providers into a CSV directory tree."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from barloom.functions.names import ticker_to_file_stem
from barloom.functions.periods import EPOCH
from barloom.markets import SERIES_KEY, UNITED_STATES
from barloom.operators.fetch import PRIMARY, Fetcher
from barloom.operators.keyed import salted_join
from barloom.operators.master import distinct_tickers, resolve_symbols
from barloom.operators.resample import month_end_last_valid
from barloom.schemas import BAR_VALUES
from barloom.session import run_concurrently
from barloom.sources.csv_tree import series_path, write_series
from barloom.sources.ledgers import DOWNLOAD_LEDGER, write_ledger
from barloom.sources.payloads import OK, check_payloads, payload_bars, rejected_payloads
from barloom.sources.prices import PriceSource
from barloom.sources.scratch import stage
from barloom.sources.versioned import overwrite_table

# Per-market subdirectory for series whose file stem collides with a ticker that sorts later.
SHARED_STEM_FOLDER = "shared_stem"


def download_daily(
    symbols: DataFrame,
    source: PriceSource,
    csv_root: str,
    output_dir: str,
    run_date: date,
    start: date = EPOCH,
    country: str = UNITED_STATES,
) -> DataFrame:
    """Download daily bars from ``start`` through the day before ``run_date`` into ``csv_root``.

    Each ticker is attempted once and gets the status ``saved``, ``too_short`` or ``error``. Bars
    are written to ``<country>/<file stem>.csv``. If file stems collide, the ticker that sorts last
    uses that path and the others are written to a subdirectory that load jobs ignore.

    Writes the ``failed`` tickers and their ledger under ``output_dir``. Returns one row per ticker.
    """
    fetcher = Fetcher(
        source.within(start, run_date - timedelta(days=1)), schedule=[PRIMARY]
    )
    fetched = fetcher.fetch(distinct_tickers(symbols))
    status = col("status")
    statuses = fetched.replace(
        {"ok": "saved", "failed": "error"}, subset="status"
    ).withColumns({"country": lit(country), "file_stem": ticker_to_file_stem("ticker")})
    primary_ticker = F.max("ticker").over(Window.partitionBy("file_stem"))
    primary_path = series_path(col("country"), stem=col("file_stem"))
    collision_path = series_path(
        col("country"), lit(SHARED_STEM_FOLDER), stem=col("ticker")
    )
    file_paths = statuses.filter(status == "saved").select(
        "ticker",
        when(col("ticker") == primary_ticker, primary_path)
        .otherwise(collision_path)
        .alias("file"),
    )
    bars = stage(fetcher.bars(fetched))
    bars_with_path = salted_join(
        bars, file_paths, ["ticker"], "inner", ["bar_no"], fetched, weight="bar_count"
    )
    failed = statuses.filter(status != "saved").select(*SERIES_KEY, "status", "error")
    run_concurrently(
        symbols.sparkSession,
        lambda: write_series(
            bars_with_path, csv_root, order=["bar_no"], path=col("file")
        ),
        lambda: overwrite_table(failed, f"{output_dir}/failed"),
        lambda: write_ledger(failed, f"{output_dir}/ledgers", DOWNLOAD_LEDGER),
    )
    write_stats = bars.groupBy("ticker").agg(
        count("*").alias("bars_written"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    report = statuses.select("ticker", "country", "status", "file_stem")
    return report.join(write_stats, "ticker", "left").fillna({"bars_written": 0})


def download_symbols(
    symbols: DataFrame,
    master: DataFrame,
    fetcher: Fetcher,
    csv_root: str,
    output_dir: str,
) -> DataFrame:
    """Fetch the requested symbols that are active in ``master`` and write their month-end rows.

    Records the other symbols as ``skipped`` (``inactive``, ``unknown``, ``too_short`` or
    ``failed``) under ``output_dir``. Returns the month-end rows that were written.
    """
    resolved = resolve_symbols(symbols, master).drop("row_no")
    is_active = col("status") == "active"
    statuses = fetcher.fetch(resolved.filter(is_active).select(SERIES_KEY))
    month_ends = stage(
        fetcher.month_ends(statuses)
        .join(statuses, "ticker")
        .select("ticker", "date", "country", "source", *BAR_VALUES)
    )
    failed = statuses.filter(col("status") != "ok").select(*resolved.columns, "error")
    skipped = failed.unionByName(resolved.filter(~is_active), allowMissingColumns=True)
    run_concurrently(
        symbols.sparkSession,
        lambda: write_series(month_ends, csv_root),
        lambda: overwrite_table(skipped, f"{output_dir}/skipped"),
    )
    return month_ends


def fetch_and_store(symbols: DataFrame, fetcher: Fetcher, output_dir: str) -> DataFrame:
    """Fetch all symbols, write the daily ``bars`` and ``statuses``, and return the statuses."""
    fetched = fetcher.fetch(distinct_tickers(symbols))
    attempts = (col("primary_used") + col("fallback_used")).alias("attempts")
    statuses = fetched.select(
        "ticker", "status", "source", attempts, "bar_count", "error"
    )
    overwrite_table(fetcher.bars(fetched), f"{output_dir}/bars")
    return overwrite_table(statuses, f"{output_dir}/statuses")


def latest_accepted_payload_ids(statuses: DataFrame) -> DataFrame:
    """Return the highest ``payload_id`` per series among payloads that passed validation."""
    accepted = statuses.filter(col("status") == OK)
    return accepted.groupBy(SERIES_KEY).agg(F.max("payload_id").alias("payload_id"))


def latest_month_ends(payloads: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each series' month-end rows, unpacking only its latest accepted payload."""
    latest_payloads = check_payloads(
        payloads.join(latest_accepted_payload_ids(statuses), "payload_id", "semi")
    )
    keys = [*SERIES_KEY, "payload_id"]
    month_ends = month_end_last_valid(
        payload_bars(latest_payloads, keys), "position", keys
    )
    return month_ends.select(*SERIES_KEY, "date", *BAR_VALUES, "payload_id")


def stage_statuses(payloads: DataFrame) -> DataFrame:
    """Validate each payload once and stage the results, keeping ``body`` only for rejected ones."""
    validated = check_payloads(payloads).drop("bars")
    return stage(validated.withColumn("body", when(col("status") != OK, col("body"))))


def ingest_payloads(payloads: DataFrame, csv_root: str, output_dir: str) -> DataFrame:
    """Write each series' latest valid JSON response to ``csv_root`` as month-end rows.

    A later invalid response never replaces a valid one. Records the ``rejected`` payloads with
    their reason under ``output_dir``. Returns the month-end rows that were written.
    """
    statuses = stage_statuses(payloads)
    month_ends = stage(latest_month_ends(payloads, statuses))
    run_concurrently(
        payloads.sparkSession,
        lambda: write_series(month_ends, csv_root),
        lambda: overwrite_table(rejected_payloads(statuses), f"{output_dir}/rejected"),
    )
    return month_ends
