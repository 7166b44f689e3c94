"""The symbol master: reference data listing each ticker, its market and its active flag."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    when,
)

from barloom.functions.names import ticker_to_file_stem
from barloom.markets import CANADA, CHINA, SERIES_KEY, UNITED_STATES, market_rank
from barloom.operators.keyed import earliest, salted_join

# Zero-based cell positions on each market's sheet. A field that a sheet lacks is left blank.
SHEET_LAYOUTS = {
    CHINA: {"ticker": 1, "attr1": 4},
    UNITED_STATES: {"ticker": 0, "attr1": 1, "attr2": 2},
    CANADA: {"ticker": 1, "attr1": 2, "attr2": 5},
}
ACTIVE_FLAG = "yes"


def select_ticker_universe(
    df: DataFrame, symbol_column: str, country: str
) -> DataFrame:
    """Select ``symbol_column`` as the tickers of one market, keeping nulls and duplicates."""
    return df.select(
        lit(country).alias("country"), df[symbol_column].cast("string").alias("ticker")
    )


def distinct_tickers(symbols: DataFrame) -> DataFrame:
    """Return the distinct non-null ``ticker`` values, without normalizing them."""
    return symbols.select("ticker").filter(col("ticker").isNotNull()).distinct()


def union_sheets(
    sheets: Mapping[str, DataFrame], flag_column: str = "currently use"
) -> DataFrame:
    """Union the exported sheets, one per market, into the input schema of ``unify_master``.

    ``row_no`` follows the order in which the rows are read, so export each sheet as one file.
    """
    sheet_dfs = [
        sheet.select(
            lit(market).alias("country"),
            sheet[flag_column].cast("string").alias("currently_use"),
            array(
                *(_quoted_column(name).cast("string") for name in sheet.columns)
            ).alias("cells"),
        )
        for market, sheet in sheets.items()
    ]
    row_no = monotonically_increasing_id().alias("row_no")
    return reduce(DataFrame.unionByName, sheet_dfs).select(row_no, "*")


def unify_master(
    sheet_rows: DataFrame, layouts: Mapping[str, Mapping[str, int]] = SHEET_LAYOUTS
) -> DataFrame:
    """One master (row_no, country, ticker, attr1, attr2, active) from differently laid out sheets.

    Values are not trimmed or case-folded, and only the exact flag ``yes`` is active.
    """

    def extract_field(name: str) -> Column:
        market_cases = [
            when(
                col("country") == market,
                get("cells", layout[name]) if name in layout else "",
            )
            for market, layout in layouts.items()
        ]
        return coalesce(*market_cases).alias(name)

    return sheet_rows.filter(col("country").isin(*layouts)).select(
        "row_no",
        "country",
        *map(extract_field, ["ticker", "attr1", "attr2"]),
        col("currently_use").eqNullSafe(ACTIVE_FLAG).alias("active"),
    )


def active_series(master: DataFrame) -> DataFrame:
    """Each (country, ticker) that has an active row, once."""
    return (
        master.filter(col("active") & col("ticker").isNotNull())
        .select(SERIES_KEY)
        .distinct()
    )


def requestable_series(master: DataFrame) -> DataFrame:
    """Return the active series that can be requested: those with a non-empty ticker."""
    return active_series(master).filter(col("ticker") != "")


def ticker_file_keys(master: DataFrame) -> DataFrame:
    """Return each series' file stem, flagging collisions with other tickers in the same market."""
    series = master.filter(col("ticker") != "").select(SERIES_KEY).distinct()
    stem_window = Window.partitionBy("file_stem", "country")
    return (
        series.withColumn("file_stem", ticker_to_file_stem("ticker"))
        .withColumn("tickers_on_stem", count("*").over(stem_window))
        .withColumn("collides", col("tickers_on_stem") > 1)
    )


def stem_candidates(master: DataFrame) -> DataFrame:
    """Return one row for each possible file ``stem`` and ``candidate`` ticker that maps to it."""
    tickers = master.filter(col("ticker") != "").select("ticker").distinct()
    stems = array_distinct(array("ticker", ticker_to_file_stem("ticker")))
    return tickers.select(
        explode(stems).alias("stem"), col("ticker").alias("candidate")
    )


def with_master_tickers(
    df: DataFrame, master: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Replace the file stem in ``ticker`` with the master ticker that uniquely matches it.

    Adds ``source_stem`` and ``name_status``. The status is ``listed`` or ``renamed`` for a unique
    match; otherwise it is ``ambiguous`` or ``unlisted`` and the stem is left unchanged.
    """
    grouped_by_stem = stem_candidates(master).groupBy(col("stem").alias("ticker"))
    lookup = grouped_by_stem.agg(
        F.min("candidate").alias("candidate"), count("*").alias("candidates")
    )
    stem = col("ticker")
    candidate = col("candidate")
    candidate_count = col("candidates")
    status = (
        when(candidate_count.isNull(), "unlisted")
        .when(candidate_count > 1, "ambiguous")
        .when(candidate == stem, "listed")
        .otherwise("renamed")
    )
    ticker = when(candidate_count == 1, candidate).otherwise(stem)
    joined = salted_join(df, lookup, ["ticker"], "left", spread_by)
    resolved = joined.withColumns(
        {"source_stem": stem, "name_status": status, "ticker": ticker}
    )
    return resolved.drop("candidate", "candidates")


def resolve_symbols(symbols: DataFrame, master: DataFrame) -> DataFrame:
    """Look up each ticker's market and ``status``: ``active``, ``inactive`` or ``unknown``.

    Uses the first master row by market order and then row order, even if a later one is active.
    """
    master_rows = master.select("ticker", "country", "row_no", "active")
    first_rows = earliest(master_rows, ["ticker"], market_rank(), "row_no")
    is_active = col("active")
    status = when(is_active, "active").when(~is_active, "inactive").otherwise("unknown")
    joined = distinct_tickers(symbols).join(first_rows, "ticker", "left")
    return joined.select("ticker", status.alias("status"), "country", "row_no")


def enrich_failures(failures: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``attr1`` and ``attr2`` from each failed series' first master row, if it has one."""
    first_rows = earliest(
        master.select(*SERIES_KEY, "row_no", "attr1", "attr2"), SERIES_KEY, "row_no"
    )
    return salted_join(
        failures,
        first_rows.drop("row_no"),
        SERIES_KEY,
        "left",
        spread_by=failures.columns,
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
