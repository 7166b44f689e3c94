"""Date arithmetic that is independent of the system clock and the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    trunc,
    when,
)

EPOCH = date(1970, 1, 1)
SECONDS_PER_DAY = 86_400


def previous_month_end(run_day: date) -> date:
    """Return the last day of the month before ``run_day``, which is the run's reporting date."""
    return run_day - timedelta(days=run_day.day)


def report_month(run_day: date) -> str:
    """Return the run's reporting month, formatted as ``yyyy.MM``."""
    return f"{previous_month_end(run_day):%Y.%m}"


def day_start_epoch_seconds(day: date) -> int:
    """Return the first epoch second of ``day`` in UTC."""
    return (day - EPOCH).days * SECONDS_PER_DAY


def day_end_epoch_seconds(day: date) -> int:
    """Return the last epoch second of ``day`` in UTC."""
    return day_start_epoch_seconds(day) + SECONDS_PER_DAY - 1


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return trunc(day, "month")


def utc_day(epoch_second: Column) -> Column:
    """Convert epoch seconds to a UTC date, returning null outside the years 1 to 9999."""
    return when(
        epoch_second.between(
            day_start_epoch_seconds(date.min), day_end_epoch_seconds(date.max)
        ),
        date_from_unix_date(floor(epoch_second / SECONDS_PER_DAY).cast("int")),
    )


def with_reporting_period(df: DataFrame, date_column: str) -> DataFrame:
    """Add the month end before ``date_column``, plus its report and file name formats."""
    period_end = date_sub(month_start(date_column), 1)
    return df.withColumns(
        {
            "period_end": period_end,
            "period_compact": date_format(period_end, "yyyyMMdd"),
            "period_iso": date_format(period_end, "yyyy-MM-dd"),
            "report_month": date_format(period_end, "yyyy.MM"),
        }
    )
