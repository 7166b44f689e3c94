"""Diff a new price history snapshot against the old one.

A snapshot has one row per source line: country, ticker, line_no, date, open, high, low and close.
Rows with a null date are not compared, but their series still counts as present in the snapshot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, min_by, when

from barloom.functions.cells import RAW_BAR_COLUMNS, parse_bar_columns
from barloom.functions.periods import previous_month_end
from barloom.markets import SERIES_KEY, sum_by_market
from barloom.operators.keyed import earliest, null_safe_join, salted_join
from barloom.schemas import OHLC

# Close prices that differ by less than this are treated as equal.
TOLERANCE = 0.01

LINE_COLUMNS = [*SERIES_KEY, "line_no", "date", *OHLC]
# Ticker comes first because Spark sorts fastest when the leading key has high cardinality.
_SERIES_DATE_KEY = ["ticker", "date", "country"]


def normalize_lines(raw_df: DataFrame) -> DataFrame:
    """Parse ``date_text`` into ``date`` and the other bar columns as numbers to compare by value."""
    renamed_df = raw_df.withColumnRenamed("date_text", "date")
    bar_columns = [name for name in RAW_BAR_COLUMNS if name in renamed_df.columns]
    return renamed_df.withColumns(parse_bar_columns(col, bar_columns))


def count_series_lines(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Count the rows per series in each snapshot, as ``new_lines`` and ``old_lines``."""
    return (
        _union_snapshots(new_df, old_df, SERIES_KEY)
        .groupBy(SERIES_KEY)
        .agg(
            count_if("is_new").alias("new_lines"),
            count_if(~col("is_new")).alias("old_lines"),
        )
    )


def find_common_series(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the series present in both snapshots. Only these are compared."""
    return count_series_lines(new_df, old_df).filter(_exclusive_side_label().isNull())


def find_universe_drift(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the series that were added (``new_only``) or removed (``old_only``)."""
    line_count = (col("new_lines") + col("old_lines")).alias("line_count")
    drift = count_series_lines(new_df, old_df).select(
        *SERIES_KEY, _exclusive_side_label().alias("side"), line_count
    )
    return drift.filter(col("side").isNotNull())


def exclude_previous_month_end(df: DataFrame, run_day: date) -> DataFrame:
    """Filter out rows dated at the previous month end, which every run is expected to add."""
    return df.filter(col("date") != previous_month_end(run_day))


def changed_rows(
    new_df: DataFrame, old_df: DataFrame, run_day: date | None
) -> DataFrame:
    """Return new rows of common series that match no old row on date and OHLC, keeping duplicates.

    If ``run_day`` is set, the preceding month end is excluded; see ``exclude_previous_month_end``.
    """
    dated_df = new_df.select(LINE_COLUMNS).filter(col("date").isNotNull())
    candidates = exclude_previous_month_end(dated_df, run_day) if run_day else dated_df
    join_keys = [*_SERIES_DATE_KEY, *OHLC]
    unmatched_df = null_safe_join(
        candidates, old_df.select(join_keys).distinct(), join_keys, "anti"
    )
    old_series = old_df.select(SERIES_KEY).distinct()
    return salted_join(
        unmatched_df,
        old_series,
        SERIES_KEY,
        "semi",
        spread_by=["line_no"],
        sized_by=new_df,
    )


def snapshot_diff(
    new_df: DataFrame,
    old_df: DataFrame,
    run_day: date | None,
    tolerance: float = TOLERANCE,
    ticker: str | None = None,
) -> DataFrame:
    """Return significant changes, each joined to the first old row for its series and date.

    ``kind`` is ``added`` if the date is new, ``null_close`` if either close price is null and
    ``changed`` if the close prices differ by at least ``tolerance``. Other changes are dropped as
    noise. Dates present only in the old snapshot are ignored.
    """
    if ticker is not None:
        new_df, old_df = (df.filter(col("ticker") == ticker) for df in (new_df, old_df))
    changed_df = changed_rows(new_df, old_df, run_day).withColumnsRenamed(
        _prefix_mapping("new", OHLC)
    )
    deduped_old_df = earliest(old_df.select(LINE_COLUMNS), _SERIES_DATE_KEY, "line_no")
    baseline_df = deduped_old_df.withColumnsRenamed(
        _prefix_mapping("old", ["line_no", *OHLC])
    )
    close_diff = F.abs(col("new_close") - col("old_close"))
    kind = (
        when(col("old_line_no").isNull(), "added")
        .when(close_diff.isNull(), "null_close")
        .when(close_diff >= tolerance, "changed")
    )
    price_columns = [f"{side}_{name}" for side in ("new", "old") for name in OHLC]
    return (
        null_safe_join(changed_df, baseline_df, _SERIES_DATE_KEY, "left")
        .select(*SERIES_KEY, "line_no", "date", kind.alias("kind"), *price_columns)
        .filter(col("kind").isNotNull())
    )


def flag_series(diff_df: DataFrame, threshold: int = 1) -> DataFrame:
    """Return the series with at least ``threshold`` differences, counted in ``diff_rows``.

    The threshold is typically the number of months between the two snapshots.
    """
    _check_threshold(threshold)
    counts = diff_df.groupBy(SERIES_KEY).agg(count("*").alias("diff_rows"))
    return counts.filter(col("diff_rows") >= threshold)


def flagged_diff_rows(diff_df: DataFrame, threshold: int = 1) -> DataFrame:
    """Return the diff rows of flagged series. Stage ``diff_df`` first, as it is read repeatedly."""
    flagged_df = flag_series(diff_df, threshold)
    return salted_join(diff_df, flagged_df, SERIES_KEY, "inner", spread_by=["line_no"])


def classify_series(
    line_counts: DataFrame, diff_df: DataFrame, threshold: int = 1
) -> DataFrame:
    """Assign each series a ``verdict``: ``new_only``, ``old_only``, ``flagged`` or ``unchanged``."""
    _check_threshold(threshold)
    diff_rows = when(_exclusive_side_label().isNull(), coalesce("diff_rows", lit(0)))
    diff_verdict = when(diff_rows >= threshold, "flagged").otherwise("unchanged")
    return line_counts.join(flag_series(diff_df), SERIES_KEY, "left").select(
        *SERIES_KEY,
        coalesce(_exclusive_side_label(), diff_verdict).alias("verdict"),
        diff_rows.alias("diff_rows"),
    )


def summarize_verdicts(verdicts: DataFrame) -> DataFrame:
    """Count series by verdict and sum the diff rows of flagged series for each market."""
    verdict = col("verdict")
    return sum_by_market(
        verdicts,
        new_only=verdict == "new_only",
        old_only=verdict == "old_only",
        compared=verdict.isin("flagged", "unchanged"),
        flagged=verdict == "flagged",
        diff_rows=when(verdict == "flagged", col("diff_rows")),
    )


def split_restatements(
    new_df: DataFrame,
    old_df: DataFrame,
    min_dates: int = 3,
    max_spread: float = 1.01,
    no_split_range: tuple[float, float] = (0.95, 1.05),
) -> DataFrame:
    """Find series whose entire history was rescaled by a constant ``factor``, as in a stock split.

    The old-to-new close price ratios must be within a factor of ``max_spread`` of each other and
    all above or all below ``no_split_range``. Only the first row per series and date in each
    snapshot is used.
    """

    def first_close(condition: Column) -> Column:
        return min_by("close", when(condition, col("line_no")))

    is_new = col("is_new")
    ratio = col("old_close") / col("new_close")
    ratio_stats = (
        _union_snapshots(new_df, old_df, [*_SERIES_DATE_KEY, "line_no", "close"])
        .filter(col("date").isNotNull())
        .groupBy(_SERIES_DATE_KEY)
        .agg(
            first_close(is_new).alias("new_close"),
            first_close(~is_new).alias("old_close"),
        )
        .filter((col("new_close") > 0) & (col("old_close") > 0))
        .groupBy(SERIES_KEY)
        .agg(
            count("*").alias("matched_dates"),
            avg(ratio).alias("factor"),
            F.max("date").alias("last_matched_date"),
            F.min(ratio).alias("least"),
            F.max(ratio).alias("greatest"),
        )
    )
    min_ratio = col("least")
    max_ratio = col("greatest")
    return ratio_stats.filter(
        (col("matched_dates") >= min_dates)
        & (max_ratio <= max_spread * min_ratio)
        & ((max_ratio < no_split_range[0]) | (min_ratio > no_split_range[1]))
    ).drop("least", "greatest")


def _union_snapshots(
    new_df: DataFrame, old_df: DataFrame, columns: list[str]
) -> DataFrame:
    return new_df.select(*columns, lit(True).alias("is_new")).unionByName(
        old_df.select(*columns, lit(False).alias("is_new"))
    )


def _exclusive_side_label() -> Column:
    return when(col("old_lines") == 0, "new_only").when(
        col("new_lines") == 0, "old_only"
    )


def _prefix_mapping(prefix: str, names: list[str]) -> dict[str, str]:
    return {name: f"{prefix}_{name}" for name in names}


def _check_threshold(threshold: int) -> None:
    if threshold < 1:
        raise ValueError(
            "a threshold below 1 would flag series that have no differences"
        )
