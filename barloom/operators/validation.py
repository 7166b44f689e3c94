"""Data quality checks for fetched bars: validation, anomaly detection and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    log,
    median,
    try_divide,
    when,
)

from barloom.functions.cells import finite_or_null
from barloom.operators.compare import TOLERANCE
from barloom.schemas import OHLC, PRICE_KEY

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def validate_bars(bars: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``reason``: the first check that a bar fails, or null. Range checks ignore nulls."""
    open_, high, low, close = (finite_or_null(col(name)) for name in OHLC)
    overshoot = greatest(greatest(open_, close) - high, low - least(open_, close))
    reason = (
        when(close.isNull(), "missing_close")
        .when(least(open_, high, low, close) <= 0, "non_positive_price")
        .when(high < low, "high_below_low")
        .when(overshoot >= tolerance, "outside_range")
        .when(col("volume") < 0, "negative_volume")
    )
    return bars.withColumn("reason", reason)


def price_anomalies(
    bars: DataFrame, min_returns: int = 20, cutoff: float = 6.0
) -> DataFrame:
    """Detect outliers in each ticker's daily returns, such as those from misplaced decimal points.

    ``score`` is a robust z-score of the log return, based on the exact median and median absolute
    deviation. Expects one bar per ticker and date, so each window partition is bounded by the
    number of calendar days. All four windows share one shuffle.
    """
    window = Window.partitionBy("ticker")
    close = col("close")
    log_return = col("log_return")
    median_return = col("centre")
    return (
        bars.filter(close > 0)
        .withColumn("log_return", log(close / lag(close).over(window.orderBy("date"))))
        .filter(log_return.isNotNull())
        .withColumns(
            {
                "returns": count("*").over(window),
                "centre": median(log_return).over(window),
            }
        )
        .filter(col("returns") >= min_returns)
        .withColumn("spread", median(F.abs(log_return - median_return)).over(window))
        .withColumn(
            "score",
            try_divide(log_return - median_return, MAD_TO_SIGMA * col("spread")),
        )
        .filter(F.abs("score") > cutoff)
        .select(*PRICE_KEY, "close", "log_return", "score")
    )


def reconcile_closes(
    left: DataFrame, right: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Summarize close price mismatches per ticker, on dates where both sources have a close.

    Expects one bar per ticker and date in each source.
    """
    joined = left.select(*PRICE_KEY, col("close").alias("first")).join(
        right.select(*PRICE_KEY, col("close").alias("second")), PRICE_KEY
    )
    abs_diff = F.abs(col("first") - col("second"))
    return (
        joined.filter(abs_diff.isNotNull())
        .groupBy("ticker")
        .agg(
            count("*").alias("days_compared"),
            count_if(abs_diff >= tolerance).alias("days_differing"),
            F.max(abs_diff).alias("max_abs_diff"),
            F.min(when(abs_diff >= tolerance, col("date"))).alias(
                "first_differing_date"
            ),
        )
    )
