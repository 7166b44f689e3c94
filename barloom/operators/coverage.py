"""Coverage, freshness and gap checks for the requested price series."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from barloom.functions.names import ticker_to_file_stem
from barloom.functions.periods import previous_month_end
from barloom.markets import CANADA, SERIES_KEY, sum_by_market
from barloom.operators.keyed import salted_join
from barloom.operators.master import requestable_series

# The percentage of a market's active tickers that a download should cover.
COVERAGE_PERCENT = 90
# Markets whose threshold is a fixed number of tickers instead.
FIXED_THRESHOLDS = {CANADA: 220}


def series_freshness(lines: DataFrame, run_date: date) -> DataFrame:
    """Return each series' ``last_date`` and freshness.

    A series is fresh only if it ends exactly on the previous month end; a later date is stale too.
    """
    expected_date = lit(previous_month_end(run_date))
    return (
        lines.groupBy(SERIES_KEY)
        .agg(F.max("date").alias("last_date"), count("date").alias("dated_rows"))
        .withColumn("fresh", col("last_date").eqNullSafe(expected_date))
        .withColumn("days_behind", datediff(expected_date, "last_date"))
    )


def freshness_counts(freshness: DataFrame) -> DataFrame:
    """Count downloaded series, stale series, and rows in fresh and stale series per market."""
    is_fresh = col("fresh")
    row_count = col("dated_rows")
    return sum_by_market(
        freshness,
        downloaded=lit(1),
        stale=~is_fresh,
        fresh_rows=when(is_fresh, row_count),
        stale_rows=when(~is_fresh, row_count),
    )


def purge_stale(lines: DataFrame, freshness: DataFrame) -> DataFrame:
    """Remove the lines of stale series from a snapshot."""
    stale_keys = freshness.filter(~col("fresh")).select(SERIES_KEY)
    return salted_join(lines, stale_keys, SERIES_KEY, "anti", spread_by=["line_no"])


def coverage_summary(
    master: DataFrame,
    freshness: DataFrame,
    percent: int = COVERAGE_PERCENT,
    fixed_thresholds: Mapping[str, int] = FIXED_THRESHOLDS,
) -> DataFrame:
    """Summarize download coverage per market.

    Reports active master rows, the download ``threshold``, and downloaded and fresh series.
    """
    combined = master.select("country", "active").unionByName(
        freshness.select("country", "fresh"), allowMissingColumns=True
    )
    fresh = col("fresh")
    counts = sum_by_market(
        combined, active=col("active"), downloaded=fresh.isNotNull(), fresh=fresh
    )
    overrides = (
        when(col("country") == market, n) for market, n in fixed_thresholds.items()
    )
    threshold = coalesce(*overrides, floor(col("active") * percent / 100))
    return counts.select(
        "country", "active", threshold.alias("threshold"), "downloaded", "fresh"
    )


def coverage_gaps(master: DataFrame, freshness: DataFrame, run_date: date) -> DataFrame:
    """Reconcile downloaded files with the expected tickers by file stem.

    ``status`` is ``fresh``, ``stale``, ``missing`` or ``unlisted``.
    """
    stem = ticker_to_file_stem("ticker").alias("file_stem")
    expected = requestable_series(master).select("country", stem, "ticker")
    files = freshness.select("country", stem, "last_date", lit(True).alias("has_file"))
    status = (
        when(count("ticker") == 0, "unlisted")
        .when(count("has_file") == 0, "missing")
        .when(F.max("last_date") == previous_month_end(run_date), "fresh")
        .otherwise("stale")
    )
    return (
        expected.unionByName(files, allowMissingColumns=True)
        .groupBy("country", "file_stem")
        .agg(
            F.min("ticker").alias("ticker"),
            F.max("last_date").alias("last_date"),
            status.alias("status"),
        )
    )


def trading_day_gaps(bars: DataFrame) -> DataFrame:
    """Find the ranges of missing trading days between each series' first and last date.

    A market's trading days are the dates on which any of its series has a bar. Both windows run
    over distinct dates, so their partition sizes are bounded by the length of the calendar.
    """
    market_window = Window.partitionBy("country").orderBy("date")
    calendar = (
        bars.select("country", "date")
        .distinct()
        .withColumns(
            {
                "day_no": row_number().over(market_window),
                "day_before": lag("date").over(market_window),
                "day_after": lead("date").over(market_window),
            }
        )
    )
    series_days = (
        bars.select(*SERIES_KEY, "date").distinct().join(calendar, ["country", "date"])
    )
    series_window = Window.partitionBy(SERIES_KEY).orderBy("date")
    intervals = series_days.select(
        *SERIES_KEY,
        lag("day_after").over(series_window).alias("gap_start"),
        col("day_before").alias("gap_end"),
        (col("day_no") - lag("day_no").over(series_window) - 1)
        .cast("long")
        .alias("missing_days"),
    )
    return intervals.filter(col("missing_days") > 0)


def missing_trading_days(bars: DataFrame) -> DataFrame:
    """The days of ``trading_day_gaps`` one by one, as (country, ticker, date)."""
    gap_date = explode(sequence("gap_start", "gap_end")).alias("date")
    calendar = bars.select("country", "date").distinct()
    return (
        trading_day_gaps(bars)
        .select(*SERIES_KEY, gap_date)
        .join(calendar, ["country", "date"], "semi")
    )
