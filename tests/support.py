"""Shared helpers for building test inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Callable
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.schemas import INPUT_TABLES
from barloom.sources import filesystem
from barloom.sources.tables import table_path


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def to_sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that tolerates floating-point error."""

    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list | None)
        ]
        return exact_values, [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(map(same, left, right))
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert same(actual_row, expected_row), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


@contextmanager
def settings(spark: SparkSession, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(table_name: str, nth: int = 1):
    """Simulate a crash just before the nth commit to ``table_name``, after files are written."""
    original_publish = filesystem.publish
    commit_counter = count(1)

    def publish_or_crash(spark, staging_path, path):
        if f"/{table_name}/" in path and next(commit_counter) == nth:
            raise SimulatedCrash("stopped for the test")
        original_publish(spark, staging_path, path)

    with mock.patch.object(filesystem, "publish", publish_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped for the test"
        ):
            yield


@contextmanager
def unreadable(tables, spared: str):
    """Temporarily corrupt all partitions except ``spared`` so that reading their files fails."""
    original_contents = {
        file: file.read_bytes()
        for table in tables
        for partition, partition_dir in table.partitions().items()
        if partition != spared
        for file in Path(table.path.removeprefix("file:"), partition_dir).glob(
            "*.parquet"
        )
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def make_call_log(path: Path) -> tuple[Callable[[str], int], Callable[[], Counter]]:
    """Return two functions that track calls from Spark tasks in a shared log file.

    The first records a call and returns the count for its name. The second returns all counts.
    """
    path.touch()

    def get_call_counts() -> Counter:
        return Counter(path.read_text().splitlines())

    def record_call(name: str) -> int:
        with path.open("a") as log:
            log.write(f"{name}\n")
        return get_call_counts()[name]

    return record_call, get_call_counts


def reference_connected_components(nodes, is_linked) -> dict:
    """Map each node to the smallest node in its connected component, using brute force."""
    component_ids = {}
    for start in sorted(nodes):
        stack = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        while stack:
            node = stack.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and is_linked(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbors, start))
            stack += neighbors
    return component_ids
