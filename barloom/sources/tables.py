"""Readers for the input tables, stored as ``<name>.parquet`` in a single data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_any(spark: SparkSession, source: str) -> DataFrame:
    """Read ``table:<catalog name>``, a ``.csv`` file with a header, or Parquet by default.

    Catalog tables can use any Spark data source, including JDBC. CSV columns are read as strings
    to preserve leading zeros in tickers.
    """
    if source.startswith("table:"):
        return spark.table(source.removeprefix("table:"))
    if source.endswith(".csv"):
        return spark.read.csv(source, header=True, multiLine=True, escape='"')
    return spark.read.parquet(source)
