"""Analysis of current and recurring ticker fetch failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    floor,
    isnull,
    lit,
    max_by,
    struct,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    when,
)

from barloom.functions.cells import cell_day
from barloom.functions.periods import month_start
from barloom.markets import SERIES_KEY
from barloom.operators.fetch import FALLBACK, PRIMARY
from barloom.operators.keyed import earliest, latest_per_key
from barloom.operators.master import active_series
from barloom.sources.payloads import OK
from barloom.sources.scratch import stage


def currently_failing(calls: DataFrame) -> DataFrame:
    """Return the series whose latest call to the price source ended in an error."""
    outcomes = calls.select(
        *SERIES_KEY, "call_id", col("error").isNotNull().alias("failed")
    )
    return (
        latest_per_key(outcomes, SERIES_KEY, "call_id")
        .filter("failed")
        .select(SERIES_KEY)
    )


def chronic_failures(
    history: DataFrame, master: DataFrame, min_streak: int = 3
) -> DataFrame:
    """Return the series in ``history`` that failed in at least ``min_streak`` consecutive months.

    Ties for the longest streak resolve to the latest. ``still_active`` indicates whether the series
    is active in the master. Entries without a ticker or a valid ``logged_on`` date are ignored.
    """
    month = month_start(cell_day(col("logged_on").cast("string")))
    failed_months = (
        history.select(*SERIES_KEY, month.alias("month")).dropna().distinct()
    )
    # Gaps and islands: subtracting the row number gives consecutive months the same group key.
    row_number = F.row_number().over(Window.partitionBy(SERIES_KEY).orderBy("month"))
    chronic = (
        failed_months.withColumn("streak", add_months("month", -row_number))
        .groupBy(*SERIES_KEY, "streak")
        .agg(count("*").alias("length"), F.min("month").alias("start"))
        .groupBy(SERIES_KEY)
        .agg(
            F.sum("length").alias("months_failed"),
            F.max("length").alias("longest_streak"),
            max_by("start", struct("length", "start")).alias("streak_start"),
        )
        .filter(col("longest_streak") >= min_streak)
    )
    active = active_series(master).withColumn("still_active", lit(True))
    return chronic.join(active, SERIES_KEY, "left").fillna({"still_active": False})


def failure_causes(calls: DataFrame, checked_payloads: DataFrame) -> DataFrame:
    """Aggregate the failures of both price sources by ``source``, market and ``cause``.

    An outage appears as many failures in one ``peak_hour``. A delisting appears in
    ``tickers_unrecovered``, which counts tickers with no successful call to either source since
    their last failure in that group.
    """
    attempts = stage(_union_source_attempts(calls, checked_payloads))
    group_keys = ["source", "country", "cause"]
    failures = attempts.dropna(subset="cause")
    last_successes = (
        attempts.filter(isnull("cause"))
        .groupBy("ticker")
        .agg(F.max("at").alias("worked"))
    )
    is_unrecovered = coalesce(col("worked") <= col("failed"), lit(True))
    totals = (
        failures.groupBy(*group_keys, "ticker")
        .agg(count("*").alias("failures"), F.max("at").alias("failed"))
        .join(last_successes, "ticker", "left")
        .groupBy(group_keys)
        .agg(
            F.sum("failures").alias("failures"),
            count("*").alias("tickers"),
            count_if(is_unrecovered).alias("tickers_unrecovered"),
        )
    )
    hour = timestamp_seconds(floor(unix_seconds("at") / 3600) * 3600).alias("peak_hour")
    hourly_counts = failures.groupBy(*group_keys, hour).agg(
        count("*").alias("peak_failures")
    )
    return totals.join(
        earliest(hourly_counts, group_keys, desc("peak_failures"), "peak_hour"),
        group_keys,
    )


def _union_source_attempts(calls: DataFrame, checked_payloads: DataFrame) -> DataFrame:
    """Union the calls to both sources, with a null ``cause`` for successful calls."""
    first_line = btrim(substring_index("error", "\n", 1), lit(" \t\r"))
    status = col("status")
    http_code = col("http_status").cast("string")
    http_cause = coalesce(concat(lit("http_"), http_code), lit("timeout"))
    fallback_cause = when(status == "http_error", http_cause).when(status != OK, status)
    primary = calls.select(lit(PRIMARY), *SERIES_KEY, "called_at", first_line)
    fallback = checked_payloads.select(
        lit(FALLBACK), *SERIES_KEY, "fetched_at", fallback_cause
    )
    return primary.union(fallback).toDF("source", *SERIES_KEY, "at", "cause")
