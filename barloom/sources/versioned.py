"""Versioned Parquet tables with atomic commits and snapshot isolation.

Overwriting Parquet in place loses data if a job fails midway. Instead, each write goes to a new
folder under ``data/`` and then commits a manifest under ``versions/`` listing the table's
folders. Readers never see a partial write. Unchanged partitions are referenced by the new
manifest rather than copied. Nothing is deleted; ``unused_folders`` lists the folders a retention
job may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from barloom.sources import filesystem

ALL_PARTITIONS = "*"

# Files are stored in data/<WRITE>=<id>/<PARTITION>=<value>, so both read as partition columns.
WRITE, PARTITION = "write_id", "part"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    marks: dict = field(default_factory=dict)


class VersionedTable:
    """A Parquet table with atomic writes.

    ``partition_by`` is a low-cardinality SQL expression, such as a year; writes overwrite whole
    partitions. Set ``clustered`` if a write can span many partitions: rows are then rebalanced by
    partition first, which avoids every task writing a small file to each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        clustered: bool = False,
    ):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.partition_by = partition_by
        self.clustered = clustered
        self._seen = 0

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        start_from: str | None = None,
    ) -> VersionedTable:
        """Open or create the table. Existing partitioning overrides ``partition_by``."""
        table = cls(spark, path, partition_by, clustered=True).create_if_absent(
            schema, start_from
        )
        table.partition_by = table.stored_partitioning() or partition_by
        return table

    def stored_partitioning(self) -> str | None:
        """Return the ``partition_by`` expression of the latest version."""
        return self._current().partition_by

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest() > 0

    def mark(self, name: str, default=None):
        """Return a progress marker committed with the data."""
        return self._current().marks.get(name, default)

    def set_mark(self, name: str, value) -> None:
        """Set a progress marker in a metadata-only commit."""
        version = self._current()
        if version.marks.get(name) != value:
            self._commit(version, marks={**version.marks, name: value})

    def partitions(self) -> dict[str, str]:
        """Map each non-empty partition to its folder. Rewriting a partition changes its folder.

        An unpartitioned table has the single partition ``ALL_PARTITIONS``.
        """
        return self._current().folders

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        return self._read(self._current(), partitions)

    def location(self) -> str:
        """Return a path or glob from which any Parquet reader can load the current snapshot."""
        version = self._current()
        if len(version.folders) > 1:
            return f"{self.path}/{{{','.join(sorted(version.folders.values()))}}}"
        return next(iter(self._folders(version)), f"{self.path}/empty")

    def create_if_absent(
        self, schema: str, start_from: str | None = None
    ) -> VersionedTable:
        """Create the table if needed, optionally seeded with the Parquet data at ``start_from``.

        Seed data is never copied or modified; the first merge writes the table's own files.
        """
        if not self.exists():
            folders = (
                {ALL_PARTITIONS: filesystem.qualify_path(self.spark, start_from)}
                if start_from
                else {}
            )
            schema_json = StructType.fromDDL(schema).jsonValue()
            self._commit(
                _Version(),
                schema=schema_json,
                partition_by=self.partition_by,
                folders=folders,
            )
        return self

    def write(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        marks: Mapping | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only ``partitions``, with ``df``.

        A listed partition with no rows in ``df`` is truncated.
        """
        self._replace(self._current(), df, partitions, marks, rows_per_file)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, sorted."""
        partition_col = expr(self.partition_by).cast("string")
        return sorted(row[0] for row in df.select(partition_col).distinct().collect())

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        marks: Mapping | None = None,
    ) -> list[str]:
        """Write ``combine(existing_df, updates_df)`` and return the affected partitions.

        Only those partitions are read and rewritten, so ``partition_by`` must depend only on key
        columns. A table stored with different partitioning gets a one-time full rewrite.
        """
        affected_partitions = self.partitions_of(updates_df)
        current = self._current()
        scope = affected_partitions if self._is_partitioned(current) else None
        self._replace(
            current, combine(self._read(current, scope), updates_df), scope, marks
        )
        return affected_partitions

    def add_columns(self, columns_ddl: str) -> None:
        """Add columns without rewriting files. Existing rows read as null in the new columns."""
        version = self._current()
        schema = StructType(
            [*StructType.fromJson(version.schema), *StructType.fromDDL(columns_ddl)]
        )
        if len({name.lower() for name in schema.names}) < len(schema):
            raise ValueError(f"{self.path} already has one of {columns_ddl}")
        self._commit(version, schema=schema.jsonValue())

    def unused_folders(self) -> list[str]:
        """List data folders not in the latest version. Older snapshots may still be using them."""
        used = {
            "/".join(folder.split("/")[:2])
            for folder in self._current().folders.values()
        }
        names = filesystem.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in names if f"data/{name}" not in used
        ]

    def start_over(self) -> None:
        """Reset the table to no rows or schema, regardless of the latest version's state."""
        self._commit(_Version(self._newest()))

    def _read(self, version: _Version, partitions: Iterable | None = None) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(version.schema)
        folders = self._folders(version, partitions)
        if not folders:
            return (
                self.spark.range(0).select().to(schema.toNullable()).filter(lit(False))
            )
        return self.spark.read.schema(schema).parquet(*folders)

    def _is_partitioned(self, version: _Version) -> bool:
        return (
            version.partition_by == self.partition_by
            and ALL_PARTITIONS not in version.folders
        )

    def _replace(
        self,
        current: _Version,
        df: DataFrame,
        partitions: Iterable | None,
        marks: Mapping | None,
        rows_per_file: int | None = None,
    ) -> None:
        retained = {}
        if partitions is not None:
            if current.folders and not self._is_partitioned(current):
                raise ValueError(
                    f"{self.path} is not partitioned by {self.partition_by}"
                )
            replaced = set(map(str, partitions))
            retained = {
                name: path
                for name, path in current.folders.items()
                if name not in replaced
            }
        written = self._write_folders(df, rows_per_file)
        if retained.keys() & written.keys():
            raise ValueError(
                f"rows for unnamed partitions {sorted(retained.keys() & written.keys())}"
            )
        self._commit(
            current,
            schema=df.schema.jsonValue(),
            partition_by=self.partition_by,
            folders={**retained, **written},
            marks={**current.marks, **(marks or {})},
        )

    def _write_folders(
        self, df: DataFrame, rows_per_file: int | None
    ) -> dict[str, str]:
        folder = filesystem.unique_path("data", f"{WRITE}=rows")
        target_path = f"{self.path}/{folder}"
        partition_cols = (
            {PARTITION: expr(self.partition_by)} if self.partition_by else {}
        )
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        output_df = df.withColumns(partition_cols)
        if self.clustered:
            output_df = output_df.hint("rebalance", *partition_cols)
        output_df.write.options(**options).parquet(
            target_path, partitionBy=list(partition_cols)
        )
        if not partition_cols:
            return {ALL_PARTITIONS: folder}
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}"
            for name in filesystem.list_names(self.spark, target_path)
            if name.startswith(f"{PARTITION}=")
        }

    def _folders(
        self, version: _Version, partitions: Iterable | None = None
    ) -> list[str]:
        selected_partitions = (
            version.folders if partitions is None else set(map(str, partitions))
        )
        return [
            f"{self.path}/{folder}" if folder.startswith("data/") else folder
            for name, folder in sorted(version.folders.items())
            if name in selected_partitions
        ]

    def _pointer(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"

    def _newest(self) -> int:
        """Return the latest version number. List manifests once, then only probe for newer ones."""
        if not self._seen:
            names = filesystem.list_names(self.spark, f"{self.path}/versions")
            manifests = [name for name in names if name.endswith(".json")]
            self._seen = int(manifests[-1].removesuffix(".json")) if manifests else 0
        version_number = self._seen
        while filesystem.exists(self.spark, self._pointer(version_number + 1)):
            version_number += 1
        self._seen = version_number
        return version_number

    def _current(self) -> _Version:
        version_number = self._newest()
        if not version_number:
            return _Version()
        return _Version(
            **json.loads(
                filesystem.read_text(self.spark, self._pointer(version_number))
            )
        )

    def _commit(self, base_version: _Version, **changes) -> None:
        """Commit the version after ``base_version``. Fails if a concurrent writer already has."""
        version = replace(base_version, number=base_version.number + 1, **changes)
        manifest_path = self._pointer(version.number)
        filesystem.create_text_atomically(
            self.spark, manifest_path, json.dumps(asdict(version))
        )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the new snapshot."""
    table = VersionedTable(df.sparkSession, path)
    table.write(df)
    return table.read()


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a versioned table or a streaming batch log."""
    table = VersionedTable(spark, path)
    if any(
        name.startswith("batch_id=")
        for name in filesystem.list_names(spark, table.path)
    ):
        return spark.read.parquet(table.path)
    return table.read()
