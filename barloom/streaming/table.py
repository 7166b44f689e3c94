"""Idempotent streaming sinks that commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.sources import filesystem
from barloom.sources.versioned import ALL_PARTITIONS, VersionedTable

CombineFn = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """An upsert sink that rewrites only the partitions containing a batch's keys.

    ``combine`` reduces existing and incoming rows to one result per key. The table's partitioning
    must depend only on key columns.
    """

    def __init__(self, table: VersionedTable, combine: CombineFn):
        self.stored = table
        self._combine = combine

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch, skipping it if it is already committed.

        The key columns of ``batch_df`` are read twice, first to find the affected partitions.
        """
        last_batch_id = self.stored.mark("batch_id", -1)
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.stored.path} is ahead of the stream's saved progress"
            )
        if batch_id > last_batch_id:
            self.stored.merge(batch_df, self._merged, {"batch_id": batch_id})

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those matching ``keys_df``, which needs the partitioning columns."""
        if keys_df is None:
            return self.stored.read()
        df = self.stored.read([ALL_PARTITIONS, *self.stored.partitions_of(keys_df)])
        return df.join(keys_df.distinct(), keys_df.columns, "semi").select(df.columns)

    def _merged(self, existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return self._combine(
            existing_df.unionByName(batch_df.select(existing_df.columns))
        ).select(existing_df.columns)


class BatchLog:
    """An append-only Parquet log that writes each batch atomically to a ``batch_id=<n>`` folder."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        filesystem.make_folder(spark, path)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return filesystem.exists(self._spark, self._folder(batch_id))

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        batch_path = self._folder(batch_id)
        if not self.has(batch_id):
            with filesystem.temporary_folder(
                self._spark, self._path, "_draft"
            ) as staging_path:
                batch_df.select(StructType.fromDDL(self._schema).names).write.parquet(
                    staging_path
                )
                filesystem.publish(self._spark, staging_path, batch_path)
        return self._spark.read.schema(self._schema).parquet(batch_path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return (
            self._spark.read.schema(self._schema).parquet(self._path).drop("batch_id")
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch_id={batch_id}"
