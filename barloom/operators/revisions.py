"""Track the source's revisions to each daily close as an SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
)

from barloom.functions.cells import nullify_non_finite_prices
from barloom.operators.keyed import HOT_KEY_THRESHOLD, split_hot_keys
from barloom.schemas import PRICE_KEY

_CHUNK_KEY = [*PRICE_KEY, "chunk"]


def revision_history(
    deliveries: DataFrame, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return one row per version of each (ticker, date).

    A version is a run of consecutive deliveries with the same close, valid from its first delivery
    until the next version starts. Non-skewed tickers need one shuffle and one window. Hot tickers
    can have unbounded deliveries per date, so their runs are computed within chunks of consecutive
    ``bar_id`` values and then merged.
    """
    closes = nullify_non_finite_prices(
        deliveries.select(*PRICE_KEY, "bar_id", "close", "fetched_at")
    )
    regular_df, hot_df = split_hot_keys(closes, ["ticker"], hot_key_threshold)
    chunked = hot_df.distinct().withColumn(
        "chunk", floor(col("bar_id") / hot_key_threshold)
    )
    versions = _equal_close_runs(regular_df, PRICE_KEY).withColumnRenamed(
        "run_no", "version_no"
    )
    return versions.unionByName(
        _merge_chunk_runs(_equal_close_runs(chunked, _CHUNK_KEY))
    )


def _equal_close_runs(closes: DataFrame, keys: list[str]) -> DataFrame:
    """Find runs of consecutive equal closes per key. Duplicate deliveries are counted once."""
    window = Window.partitionBy(keys).orderBy("bar_id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = (
        closes.withColumn("carries_on", _continues_run("close", "close", window))
        .withColumn("place", dense_rank().over(window))
        .withColumn("end", F.max("place").over(unbounded_window) + 1)
        .filter("carries_on = 0")
    )
    run_length = coalesce(lead("place").over(window), "end") - col("place")
    return run_starts.select(
        *keys,
        row_number().over(window).alias("run_no"),
        "close",
        run_length.cast("long").alias("deliveries"),
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(window).alias("valid_to"),
    )


def _merge_chunk_runs(runs: DataFrame) -> DataFrame:
    """Assign version numbers across chunks and merge runs that span chunk boundaries."""
    versioned_runs = runs.join(_chunk_offsets(runs), _CHUNK_KEY).withColumns(
        {
            "version_no": (col("offset") + col("run_no")).cast("int"),
            "valid_to": coalesce("valid_to", "next_chunk_from"),
        }
    )
    return versioned_runs.groupBy(*PRICE_KEY, "version_no").agg(
        min_by("close", "chunk").alias("close"),
        F.sum("deliveries").alias("deliveries"),
        min_by("valid_from", "chunk").alias("valid_from"),
        max_by("valid_to", "chunk").alias("valid_to"),
    )


def _chunk_offsets(runs: DataFrame) -> DataFrame:
    """Return each chunk's offset from run to version numbers, and the next chunk's start time."""
    window = Window.partitionBy(PRICE_KEY).orderBy("chunk")
    chunks = runs.groupBy(_CHUNK_KEY).agg(
        count("*").alias("runs"),
        min_by("close", "run_no").alias("first_close"),
        max_by("close", "run_no").alias("last_close"),
        min_by("valid_from", "run_no").alias("chunk_from"),
    )
    new_version_count = col("runs") - _continues_run(
        "last_close", "first_close", window
    )
    return chunks.withColumn("added", new_version_count).select(
        *_CHUNK_KEY,
        (F.sum("added").over(window) - col("runs")).alias("offset"),
        lead("chunk_from").over(window).alias("next_chunk_from"),
    )


def _continues_run(prev_column: str, column: str, window: WindowSpec) -> Column:
    """Return 1 if a previous row exists and its ``prev_column`` equals ``column``, else 0."""
    # NaN closes were nullified upstream, so the NaN default ensures the first row never matches.
    return (
        lag(prev_column, 1, float("nan"))
        .over(window)
        .eqNullSafe(col(column))
        .cast("int")
    )
