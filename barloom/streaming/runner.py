"""Base class and source helpers for running streaming jobs on folders or stored tables."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barloom.operators.keyed import latest_per_key
from barloom.sources.scratch import scratch_scope
from barloom.sources.versioned import VersionedTable
from barloom.streaming.table import CombineFn, KeyedTable, BatchLog

BACKFILL_BATCHES = 3


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``output``.

    On restart, Spark replays the interrupted batch, and tables that already committed it skip it.
    A job's ``layout`` applies only when its tables are created.
    """

    input_table: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, before ``write_batch``."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe to read while the job runs."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or else with AvailableNow."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.write_batch(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def backfill(self, df: DataFrame, num_batches: int = BACKFILL_BATCHES) -> DataFrame:
        """Replay a static table through the job in about ``num_batches`` micro-batches.

        The rows are written once to a landing table under ``output``, so an interrupted backfill
        can resume from its checkpoint.
        """
        landing = VersionedTable(self.spark, f"{self.output}/backfill")
        if not landing.exists():
            landing.write(df, rows_per_file=math.ceil(df.count() / num_batches))
        files_per_batch = max(
            1, math.ceil(len(landing.read().inputFiles()) / num_batches)
        )
        stream_df = read_parquet_stream(
            self.spark, landing.location(), df.schema, files_per_batch
        )
        return self.catch_up(stream_df)

    def _table(
        self,
        name: str,
        schema: str,
        partition_by: str,
        combine: CombineFn,
        start_from: str | None = None,
    ) -> KeyedTable:
        path = f"{self.output}/{name}"
        table = VersionedTable.open_or_create(
            self.spark, path, schema, partition_by, start_from
        )
        return KeyedTable(table, combine)

    def _log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.output}/{name}", schema)


def make_latest_combiner(keys: Sequence[str], order_col: str) -> CombineFn:
    """Return a combiner that deduplicates by ``keys``, keeping the highest ``order_col``."""
    return lambda df: latest_per_key(df, keys, order_col)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
