"""Queries that backfill the streaming jobs by replaying a full input table in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from barloom.operators.retrieval import RuleRetriever
from barloom.queries.common import resolve_output_folder
from barloom.sources.tables import load_table, table_path
from barloom.streaming.bars import BarUpsert, MonthlyChange, RevisionAlerts
from barloom.streaming.ingest import CsvLoad, PayloadIngest, QuestionRetrieval
from barloom.streaming.monitors import FetchFailureRate, SeriesFreshness
from barloom.streaming.runner import StreamJob


def stream_bar_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert bars into the price table, handling duplicates, corrections and late data."""
    output = resolve_output_folder(spark, output, "bar-upsert")
    job = BarUpsert(spark, output, start_from=table_path(data_dir, "stock_data"))
    return _backfill(job, data_dir)


def stream_monthly_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update month-over-month changes as daily bars and their corrections arrive."""
    return _backfill(
        MonthlyChange(spark, resolve_output_folder(spark, output, "monthly-change")),
        data_dir,
    )


def stream_revision_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when versions of the same daily close differ by a cent or more."""
    return _backfill(
        RevisionAlerts(spark, resolve_output_folder(spark, output, "alerts")), data_dir
    )


def stream_payload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate incoming JSON payloads, keeping each series' latest valid month-end rows."""
    return _backfill(
        PayloadIngest(spark, resolve_output_folder(spark, output, "payloads")), data_dir
    )


def stream_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV files into a price table as they land, with the new tree overriding the old."""
    return _backfill(
        CsvLoad(spark, resolve_output_folder(spark, output, "csv-stream")), data_dir
    )


def stream_ticker_freshness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor which series lag behind their market as bars arrive."""
    return _backfill(
        SeriesFreshness(spark, resolve_output_folder(spark, output, "freshness")),
        data_dir,
    )


def stream_fetch_failure_rate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the hourly failure rate of the price source per market."""
    return _backfill(
        FetchFailureRate(spark, resolve_output_folder(spark, output, "failure-rate")),
        data_dir,
    )


def stream_question_retrieval(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tag incoming questions and attach their most similar rules for the chat model."""
    retriever = RuleRetriever(load_table(spark, data_dir, "rule_docs"))
    job = QuestionRetrieval(
        spark, resolve_output_folder(spark, output, "questions"), retriever
    )
    rule_ids = concat_ws(",", col("rule_ids").cast("array<string>")).alias("rule_ids")
    return _backfill(job, data_dir).select(
        "question_id", rule_ids, "wants_chart", "subject"
    )


def _backfill(job: StreamJob, data_dir: str) -> DataFrame:
    return job.backfill(load_table(job.spark, data_dir, job.input_table))
