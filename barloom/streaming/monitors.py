"""Feed health monitoring with stateful aggregations.

Spark's state store holds one row per series, or per market and hour. Each micro-batch emits the
changed rows, which are upserted into an output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, when, window

from barloom.functions.cells import finite_or_null
from barloom.markets import SERIES_KEY
from barloom.operators.coverage import COVERAGE_PERCENT
from barloom.operators.keyed import salted_join
from barloom.sources.layout import Layout, period_start
from barloom.sources.scratch import stage
from barloom.streaming.runner import StreamJob, make_latest_combiner
from barloom.streaming.table import KeyedTable

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(window_start) / 86400)))"


class _Monitor(StreamJob):
    output_mode = "update"
    totals: KeyedTable

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch, staging it first so the stateful aggregation runs only once."""
        self.totals.merge(
            stage(batch_df).withColumn("batch_id", lit(batch_id)), batch_id
        )


class SeriesFreshness(_Monitor):
    """Tracks each series' last close date and its lag behind the latest in its market."""

    input_table = "daily_bars"

    def __init__(self, spark: SparkSession, output: str, layout: Layout = Layout()):
        super().__init__(spark, output)
        self.totals = self._table(
            "series",
            "country string, ticker string, last_date date, last_fetched_at timestamp, "
            "batch_id bigint",
            layout.by_ticker(),
            make_latest_combiner(SERIES_KEY, "batch_id"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        close_date = when(finite_or_null(col("close")).isNotNull(), col("date"))
        return stream_df.groupBy(SERIES_KEY).agg(
            F.max(close_date).alias("last_date"),
            F.max("fetched_at").alias("last_fetched_at"),
        )

    def result(self) -> DataFrame:
        series_df = self.totals.read().drop("batch_id")
        markets_df = series_df.groupBy("country").agg(
            F.max("last_date").alias("market_date")
        )
        lag_days = datediff("market_date", "last_date").alias("days_behind")
        joined_df = salted_join(
            series_df, markets_df, ["country"], "inner", spread_by=["ticker"]
        )
        return joined_df.select(*series_df.columns, lag_days)


class FetchFailureRate(_Monitor):
    """Tracks the provider call failure rate per market and UTC hour."""

    input_table = "provider_calls"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        layout: Layout = Layout(),
        success_percent: int = COVERAGE_PERCENT,
    ):
        super().__init__(spark, output)
        self.totals = self._table(
            "hours",
            "country string, window_start timestamp, calls bigint, failures bigint, "
            "batch_id bigint",
            period_start(_UTC_DAY, layout.period),
            make_latest_combiner(["country", "window_start"], "batch_id"),
        )
        self.success_percent = success_percent

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.groupBy("country", window("called_at", "1 hour"))
            .agg(count("*").alias("calls"), count("error").alias("failures"))
            .select(
                "country",
                col("window.start").alias("window_start"),
                "calls",
                "failures",
            )
        )

    def result(self) -> DataFrame:
        calls = col("calls")
        failures = col("failures")
        metrics = {
            "failure_rate": failures / calls,
            "below_threshold": 100 * (calls - failures) < self.success_percent * calls,
        }
        return self.totals.read().drop("batch_id").withColumns(metrics)
