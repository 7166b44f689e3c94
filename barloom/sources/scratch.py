"""Materialize intermediate tables to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.filesystem import temporary_folder, unique_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or else the shared directory."""
    return unique_path(_scope.get() or shared_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    DataFrames built in the block may read from them, so consume or write those before it exits.
    """
    with temporary_folder(spark, shared_folder(spark), "barloom") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, so external services are not called again, and gives the planner
    accurate size statistics, so a small result is broadcast and a large one is not.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "staged")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with ``stage`` and immediately clean up its shuffle files."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_SETTING) == "true":
        return stage(rows)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables materialized inside the block on exit.

    Yields a function that runs ``settle`` in the outer scope, for results needed after the block.
    """
    outer_context = copy_context()
    with scratch_scope(spark):
        yield partial(outer_context.run, settle)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``stage``, this preserves partitioning and row order exactly."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()
