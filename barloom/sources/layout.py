"""SQL expressions that define how stored tables are partitioned."""

from __future__ import annotations

from dataclasses import dataclass

PERIODS = ("year", "month", "day")


def period_start(date_column: str, period: str) -> str:
    """Return a SQL expression that truncates ``date_column`` to the first day of its period."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    return date_column if period == "day" else f"trunc({date_column}, '{period}')"


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme based on time period and ticker hash bucket.

    Today's bars for all tickers fall in one period, and the full history of a few tickers falls
    in a few buckets. Tune ``period`` and ``buckets`` for partitions of a few hundred megabytes.
    """

    period: str = "year"
    buckets: int = 4

    def by_ticker(self) -> str:
        """Return the SQL expression for the ticker's hash bucket."""
        return f"pmod(xxhash64(ticker), {self.buckets})"

    def by_ticker_and_time(self, date_column: str) -> str:
        """Return the SQL expression for the partition value ``<bucket>_<period start date>``."""
        return (
            f"concat({self.by_ticker()}, '_', {period_start(date_column, self.period)})"
        )


def bucket_of(partition: str) -> str:
    """Extract the bucket from a ``Layout.by_ticker_and_time`` partition value."""
    return partition.partition("_")[0]
