"""Queries that read and write CSV directory trees and maintain the price table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from barloom.markets import SERIES_KEY
from barloom.plans.mending import merge_with_split_adjustment
from barloom.plans.monthly_run import MonthlyRun
from barloom.queries import common
from barloom.queries.common import RUN_DAY
from barloom.schemas import OHLC, PRICE_TABLE
from barloom.sources.csv_tree import (
    OLD_TREE,
    decode_files,
    read_trees,
    scan_csv,
    write_series,
)
from barloom.sources.models import RecordedChat
from barloom.sources.stand_ins import CODE_POINT_EMBEDDER
from barloom.sources.tables import load_table


def csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected encoding and decoded length of each series file."""
    decoded = decode_files(load_table(spark, data_dir, "bar_files"))
    series_files = decoded.filter(col("tree").isNotNull())
    return series_files.select("path", "encoding", length("text").alias("characters"))


def csv_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the CSV trees with its status, encoding and valid and invalid row counts.

    ``barloom read --manifest`` does the same for directories.
    """
    return common.scan_csv_trees(spark, data_dir).manifest().drop("tree", *SERIES_KEY)


def csv_tree_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV trees with mixed headers and encodings into one typed DataFrame of bars.

    ``barloom read`` does the same for directories.
    """
    return common.scan_csv_trees(spark, data_dir).bars()


def snapshot_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the old snapshot to a CSV tree, overlay the new one and read the result back."""
    output_dir = common.resolve_output_folder(spark, output, "snapshot")
    columns = [*SERIES_KEY, "date", *OHLC]
    new_df, old_df = common.load_snapshots(spark, data_dir)
    for snapshot in (old_df, new_df):
        write_series(snapshot.select(columns).dropna(subset="date"), output_dir)
    return (
        scan_csv(read_trees(spark, new=output_dir, markets=None)).bars().select(columns)
    )


def split_adjust_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge fetched bars, adjust stored pre-split history and return the adjusted rows."""
    output = common.resolve_output_folder(spark, output, "splits")
    prices = common.price_table(spark, data_dir, output)
    return merge_with_split_adjustment(
        prices, load_table(spark, data_dir, "daily_bars"), output
    )


def register_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Return the price table registered in the catalog under ``database``."""
    output = common.resolve_output_folder(spark, output, "catalog")
    database = database or common.database_for(output)
    return spark.table(f"`{database}`.{PRICE_TABLE}")


def monthly_run_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Run the full monthly pipeline: download, view, compare, check, load, index and answer."""
    output = common.resolve_output_folder(spark, output, "monthly-run")
    questions = load_table(spark, data_dir, "user_questions")
    pipeline = MonthlyRun(
        symbols=load_table(spark, data_dir, "ticker_list"),
        source=common.recorded_fetcher(spark, data_dir).primary,
        files=load_table(spark, data_dir, "bar_files"),
        master=common.master(spark, data_dir),
        prices=common.price_table(spark, data_dir, output),
        database=common.database_for(output),
        rules=load_table(spark, data_dir, "rule_docs"),
        embedder=CODE_POINT_EMBEDDER,
        questions=questions,
        chat=RecordedChat(questions),
        output=output,
        run_day=run_day,
        reply_commits=1,
    )
    return pipeline.run()
