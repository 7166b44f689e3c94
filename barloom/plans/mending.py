"""Repair price history: backfill gaps from the fallback source and adjust for stock splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    median,
)

from barloom.operators.coverage import missing_trading_days
from barloom.operators.fetch import FALLBACK, PRIMARY
from barloom.operators.keyed import latest_per_key
from barloom.operators.resample import latest_deliveries
from barloom.operators.validation import validate_bars
from barloom.plans.price_table import merge_bars
from barloom.schemas import BAR_VALUES, PRICE_KEY, PRICES
from barloom.session import run_concurrently
from barloom.sources.payloads import check_payloads, payload_bars
from barloom.sources.scratch import stage
from barloom.sources.versioned import VersionedTable, overwrite_table


def backfill_bars(deliveries: DataFrame, payloads: DataFrame, output: str) -> DataFrame:
    """Backfill invalid or missing primary bars from the fallback source.

    Uses the day's latest valid fallback bar in full; nothing is interpolated, and valid primary
    bars are never replaced. Writes the backfilled ``history``, with each bar's ``source``, and the
    remaining ``unfilled`` days. Returns every day that needed a backfill, with its ``reason``.
    """
    primary = stage(
        validate_bars(latest_deliveries(deliveries).select(*PRICE_KEY, *BAR_VALUES))
    )
    gaps = missing_trading_days(deliveries).select(PRICE_KEY).distinct()
    targets = primary.select(*PRICE_KEY, "reason").dropna(subset="reason")
    targets = targets.union(
        gaps.join(primary, PRICE_KEY, "anti").withColumn("reason", lit("gap"))
    )

    fallback = validate_bars(
        payload_bars(check_payloads(payloads), keep=["ticker", "payload_id"])
    )
    latest_fallback = latest_per_key(
        fallback.filter(isnull("reason")), PRICE_KEY, "payload_id", "position"
    )
    is_filled = isnotnull("payload_id").alias("filled")
    joined = targets.join(latest_fallback.drop("reason"), PRICE_KEY, "left")
    backfill_days = stage(
        joined.select(*PRICE_KEY, "reason", is_filled, "payload_id", *BAR_VALUES)
    )

    bar_columns = [*PRICE_KEY, *BAR_VALUES]
    valid_primary = primary.filter(isnull("reason")).select(
        *bar_columns, lit(PRIMARY).alias("source")
    )
    backfilled = backfill_days.filter("filled").select(
        *bar_columns, lit(FALLBACK).alias("source")
    )
    run_concurrently(
        deliveries.sparkSession,
        lambda: overwrite_table(valid_primary.union(backfilled), f"{output}/history"),
        lambda: overwrite_table(
            backfill_days.filter("NOT filled").select(*PRICE_KEY, "reason"),
            f"{output}/unfilled",
        ),
    )
    return backfill_days


def detect_split_factors(
    stored: DataFrame,
    fetched: DataFrame,
    min_dates: int = 3,
    tolerance: float = 0.01,
    no_split_range: tuple[float, float] = (0.95, 1.05),
) -> DataFrame:
    """Return tickers whose stored and fetched closes differ by a consistent split ``factor``.

    The factor is the median ratio of stored to fetched close. It must be outside
    ``no_split_range``, with over half of the ratios within a relative ``tolerance`` of it. Both
    inputs have one bar per key, so each window partition is bounded by the number of dates.
    """
    stored_closes, fetched_closes = (
        bars.filter(col("close") > 0).select(
            *PRICE_KEY, col("close").cast("double").alias(alias)
        )
        for bars, alias in ((stored, "before"), (fetched, "after"))
    )
    ratio = col("before") / col("after")
    factor = col("factor")
    return (
        stored_closes.join(fetched_closes, PRICE_KEY)
        .withColumn("factor", median(ratio).over(Window.partitionBy("ticker")))
        .groupBy("ticker", "factor")
        .agg(
            count("*").alias("matched_dates"),
            count_if(F.abs(ratio - factor) <= tolerance * factor).alias(
                "agreeing_dates"
            ),
        )
        .filter((col("matched_dates") >= min_dates) & ~factor.between(*no_split_range))
        .filter("2 * agreeing_dates > matched_dates")
    )


def merge_with_split_adjustment(
    prices: VersionedTable, deliveries: DataFrame, output: str
) -> DataFrame:
    """Upsert fetched bars and split-adjust the older history in a single commit.

    Writes the detected ``splits`` under ``output``. The adjustment is idempotent, because stored
    and fetched closes match after the merge. Returns the stored rows not replaced by a fetched bar,
    with their ``factor`` and their prices divided by it.
    """
    stored = prices.read()
    fetched = stage(latest_deliveries(deliveries))
    splits = overwrite_table(
        detect_split_factors(stored, fetched), f"{output}/splits"
    ).select("ticker", "factor")
    factor = coalesce("factor", lit(1.0))
    retained = stored.join(fetched, PRICE_KEY, "anti").join(splits, "ticker", "left")
    adjusted = retained.withColumns(
        {name: col(name).cast("double") / factor for name in PRICES}
    )
    rescaled = adjusted.dropna(subset="factor")
    updates = fetched.unionByName(rescaled, allowMissingColumns=True)
    merge_bars(prices, updates.withColumn("is_update", lit(True)), "is_update")
    return adjusted.select(*PRICE_KEY, "country", factor.alias("factor"), *BAR_VALUES)
