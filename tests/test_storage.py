"""Test versioned tables and scratch storage."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from barloom.session import run_concurrently, time_limit
from barloom.sources import filesystem
from barloom.sources.scratch import (
    scratch_scope,
    settle,
    shared_folder,
    stage,
    workspace,
)
from barloom.sources.versioned import VersionedTable, read_stored_table, overwrite_table
from tests.support import make_df, rows_of, stop_before_commit

SCHEMA = "month string, value int"


@pytest.fixture
def table(spark, out):
    monthly_table = VersionedTable(spark, out, "month")
    monthly_table.write(make_df(spark, SCHEMA, [("2025.09", 1), ("2025/10", 2)]))
    return monthly_table


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_partition_overwrite_preserves_other_partition_files(spark, table):
    snapshot_df = table.read()
    partition_paths = table.partitions()
    table.write(make_df(spark, SCHEMA, [("2025/10", 3)]), ["2025/10"])
    assert rows_of(table.read()) == [("2025.09", 1), ("2025/10", 3)]
    assert rows_of(spark.read.parquet(table.location())) == rows_of(table.read())
    assert table.partitions()["2025.09"] == partition_paths["2025.09"]
    assert rows_of(snapshot_df) == [("2025.09", 1), ("2025/10", 2)]


def test_empty_overwrite_clears_partition(spark, table):
    table.write(make_df(spark, SCHEMA, []), ["2025/10"])
    assert rows_of(table.read()) == [("2025.09", 1)]
    assert table.read(["2025/10"]).dtypes == table.read().dtypes


def test_write_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="unnamed"):
        table.write(make_df(spark, SCHEMA, [("2025.09", 9)]), ["2025/10"])


def test_uncommitted_write_leaves_rows_and_metadata_unchanged(spark, table, out):
    with stop_before_commit("out"):
        table.write(make_df(spark, SCHEMA, [("2025.09", 9)]), marks={"step": 1})
    assert rows_of(read_stored_table(spark, out), "value") == [(1,), (2,)]
    assert table.mark("step") is None
    assert len(table.unused_folders()) == 1


def test_merge_reads_only_affected_partitions(spark, table):
    def combine(existing_df, updates_df):
        assert rows_of(existing_df) == [("2025/10", 2)]
        return existing_df.union(updates_df)

    assert table.merge(make_df(spark, SCHEMA, [("2025/10", 3)]), combine) == ["2025/10"]
    assert rows_of(table.read(), "value") == [(1,), (2,), (3,)]


def test_merge_fails_on_concurrent_write_conflict(spark, table, out):
    def combine(existing_df, updates_df):
        VersionedTable(spark, out, "month").write(
            make_df(spark, SCHEMA, [("2025/10", 7)]), ["2025/10"]
        )
        return existing_df.union(updates_df)

    with pytest.raises(FileExistsError):
        table.merge(make_df(spark, SCHEMA, [("2025/10", 3)]), combine)
    assert rows_of(table.read(), "value") == [(1,), (7,)]


def test_overwrite_can_read_from_target_table(spark, out):
    original_df = overwrite_table(spark.range(3), out)
    assert rows_of(
        overwrite_table(original_df.select((col("id") * 2).alias("id")), out)
    ) == [(0,), (2,), (4,)]


def test_reading_missing_table_raises_file_not_found(spark, out):
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, out)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_path = local_path(stage(spark.range(1)).inputFiles()[0])
    with scratch_scope(spark):
        [staged_df] = run_concurrently(spark, lambda: stage(spark.range(1)))
        scoped_path = local_path(staged_df.inputFiles()[0])
        assert scoped_path.is_relative_to(local_path(shared_folder(spark)))
    assert unscoped_path.exists() and not scoped_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_spark) == "hdfs:///shared"


def test_time_limit_cancels_only_its_own_jobs(spark):
    start_time = time.monotonic()
    with pytest.raises(Exception, match="cancelled"), time_limit(spark, 1):
        spark.range(10**15).agg(F.max(xxhash64("id"))).collect()
    assert time.monotonic() - start_time < 30
    assert spark.range(5).count() == 5


def test_workspace_deletes_intermediate_tables_and_keeps_result(spark):
    with workspace(spark) as persist_result:
        intermediate_df = settle(spark.range(3))
        intermediate_files = intermediate_df.inputFiles()
        result_df = persist_result(intermediate_df)
    assert result_df.count() == 3
    assert not any(filesystem.exists(spark, path) for path in intermediate_files)
