"""Streaming jobs for price bars that handle duplicates, corrections and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    when,
)

from barloom.functions.cells import nullify_non_finite_prices
from barloom.functions.periods import month_start
from barloom.operators.compare import TOLERANCE
from barloom.operators.keyed import earliest, latest_per_key
from barloom.operators.monthly import MONTH_KEY, PCT, with_change
from barloom.operators.upsert import with_stored_prices
from barloom.schemas import CHANGE_VIEW_SCHEMA, PRICE_KEY, PRICE_TABLE_SCHEMA
from barloom.sources.layout import Layout, bucket_of
from barloom.sources.scratch import stage
from barloom.streaming.runner import StreamJob, make_latest_combiner


class BarUpsert(StreamJob):
    """Upserts bars into ``prices``, storing ``bar_id`` to resolve out-of-order updates."""

    input_table = "daily_bars"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        layout: Layout = Layout(),
        start_from: str | None = None,
    ):
        super().__init__(spark, output)
        self.prices = self._table(
            "prices",
            f"{PRICE_TABLE_SCHEMA}, bar_id bigint",
            layout.by_ticker_and_time("date"),
            make_latest_combiner(PRICE_KEY, "bar_id"),
            start_from,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_stored_prices(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.prices.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.prices.read()


class MonthlyChange(StreamJob):
    """Incrementally maintains month-over-month changes in the ``monthly`` table.

    All daily ``closes`` are retained because a correction can retract a month's last close, which
    requires falling back to the previous day. Each batch recomputes closes only for the months it
    contains, and changes for those months and the following ones. Earlier periods are read only
    for tickers with no later month from which to get the previous close.
    """

    input_table = "daily_bars"

    def __init__(self, spark: SparkSession, output: str, layout: Layout = Layout()):
        super().__init__(spark, output)
        partition_by = layout.by_ticker_and_time("month_start_date")
        self.closes = self._table(
            "closes",
            "ticker string, month_start_date date, date date, country string, close double, "
            "bar_id bigint",
            partition_by,
            make_latest_combiner([*MONTH_KEY, "date"], "bar_id"),
        )
        schema = f"{CHANGE_VIEW_SCHEMA}, batch_id bigint"
        self.monthly = self._table(
            "monthly", schema, partition_by, _get_latest_monthly_closes
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        month = month_start("date").alias("month_start_date")
        return nullify_non_finite_prices(
            stream_df.select(*PRICE_KEY, month, "country", "close", "bar_id")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.closes.merge(batch_df, batch_id)
        daily_closes_df = self.closes.read(batch_df.select(MONTH_KEY))
        month_ends_df = earliest(
            daily_closes_df, MONTH_KEY, isnull("close"), desc("date")
        )
        monthly_close = col("close").alias("monthly_close")
        updates_df = stage(month_ends_df.select(*MONTH_KEY, "country", monthly_close))
        existing_df = self._months_around(updates_df).drop("monthly_change_amt", PCT)
        combined_df = existing_df.unionByName(
            updates_df.withColumn("batch_id", lit(batch_id)), allowMissingColumns=True
        )

        month_window = Window.partitionBy("ticker").orderBy("month_start_date")
        preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
        is_new = col("batch_id") == batch_id
        seed_close = min_by(
            "prev_monthly_close", when(~is_new, col("month_start_date"))
        )
        seeded_df = combined_df.withColumn(
            "opening", seed_close.over(Window.partitionBy("ticker"))
        )
        prev_close = coalesce(
            last("monthly_close", ignorenulls=True).over(preceding_window), "opening"
        )
        lagged_df = latest_per_key(seeded_df, MONTH_KEY, "batch_id").withColumns(
            {
                "prev_monthly_close": prev_close,
                "moved": is_new | lag(is_new).over(month_window),
            }
        )
        changes_df = with_change(lagged_df.filter("moved")).withColumn(
            "batch_id", lit(batch_id)
        )
        self.monthly.merge(stage(changes_df), batch_id)

    def result(self) -> DataFrame:
        return self.monthly.read().drop("batch_id")

    def _months_around(self, updates_df: DataFrame) -> DataFrame:
        """Read the updated tickers' months, starting at each bucket's first affected period."""
        table = self.monthly.stored
        tickers_df = updates_df.select("ticker").distinct()
        first_affected = {
            bucket_of(name): name for name in reversed(table.partitions_of(updates_df))
        }
        partitions = [
            name for name in table.partitions() if bucket_of(name) in first_affected
        ]
        earlier_partitions = {
            name for name in partitions if name < first_affected[bucket_of(name)]
        }
        months_df = table.read(set(partitions) - earlier_partitions).join(
            tickers_df, "ticker", "semi"
        )
        unmatched_df = tickers_df.join(months_df, "ticker", "anti")
        if not earlier_partitions or unmatched_df.isEmpty():
            return months_df
        return months_df.unionByName(
            table.read(earlier_partitions).join(unmatched_df, "ticker", "semi")
        )


class RevisionAlerts(StreamJob):
    """Maintains one row in ``alerts`` per ticker and day revised by ``tolerance`` or more.

    ``ranges`` holds each day's first, latest, minimum and maximum close. Each batch updates the
    ranges for the days it contains and checks only those for alerts.
    """

    input_table = "daily_bars"

    _CLOSES = ("first_close", "latest_close", "min_close", "max_close")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        layout: Layout = Layout(),
        tolerance: float = TOLERANCE,
    ):
        super().__init__(spark, output)
        self.tolerance = tolerance
        closes_ddl = ", ".join(f"{name} double" for name in self._CLOSES)
        schema = (
            f"ticker string, date date, first_id bigint, latest_id bigint, {closes_ddl}"
        )
        partition_by = layout.by_ticker_and_time("date")
        self.ranges = self._table("ranges", schema, partition_by, _merge_close_ranges)
        self.alerts = self._table("alerts", schema, partition_by, _merge_close_ranges)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            nullify_non_finite_prices(stream_df)
            .filter(col("close").isNotNull())
            .select(
                *PRICE_KEY,
                *(col("bar_id").alias(name) for name in ("first_id", "latest_id")),
                *(col("close").alias(name) for name in self._CLOSES),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ranges.merge(batch_df, batch_id)
        affected_df = self.ranges.read(batch_df.select(PRICE_KEY))
        alerts_df = affected_df.filter(
            col("max_close") - col("min_close") >= self.tolerance
        )
        self.alerts.merge(stage(alerts_df), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().select(*PRICE_KEY, *self._CLOSES)


def _get_latest_monthly_closes(months: DataFrame) -> DataFrame:
    return latest_per_key(months, MONTH_KEY, "batch_id").dropna(subset="monthly_close")


def _merge_close_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(PRICE_KEY).agg(
        F.min("first_id").alias("first_id"),
        F.max("latest_id").alias("latest_id"),
        min_by("first_close", "first_id").alias("first_close"),
        max_by("latest_close", "latest_id").alias("latest_close"),
        F.min("min_close").alias("min_close"),
        F.max("max_close").alias("max_close"),
    )
