"""Streaming ingestion of raw JSON payloads, CSV files and user questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, rank, when

from barloom.functions.language import tag_questions
from barloom.markets import SERIES_KEY
from barloom.operators.retrieval import RuleRetriever
from barloom.operators.upsert import with_stored_prices
from barloom.plans.download import (
    latest_month_ends,
    latest_accepted_payload_ids,
    stage_statuses,
)
from barloom.plans.load import ordered_bars
from barloom.schemas import BAR_SCHEMA, INPUT_TABLES, PRICE_KEY, PRICE_TABLE_SCHEMA
from barloom.session import run_concurrently
from barloom.sources.csv_tree import locate_escaped, scan_csv
from barloom.sources.layout import Layout
from barloom.sources.payloads import OK, rejected_payloads
from barloom.sources.scratch import stage
from barloom.sources.text_files import list_files, with_contents
from barloom.streaming.runner import StreamJob, make_latest_combiner


class PayloadIngest(StreamJob):
    """Maintains ``month_ends`` from each series' latest valid payload and logs ``rejected`` ones.

    A valid payload with no closes is stored as a single row with a null date, so it still
    supersedes the series' previous data.
    """

    input_table = "chart_payloads"

    def __init__(self, spark: SparkSession, output: str, layout: Layout = Layout()):
        super().__init__(spark, output)
        base_ddl = "country string, ticker string, payload_id bigint"
        partition_by = layout.by_ticker()
        counts_ddl = f"{base_ddl}, accepted bigint, rejected bigint"
        bar_ddl = f"{base_ddl}, {BAR_SCHEMA}"
        self.tallies = self._table(
            "tallies", counts_ddl, partition_by, _merge_payload_counts
        )
        self.month_ends = self._table(
            "month_ends", bar_ddl, partition_by, _get_latest_payload_rows
        )
        self.rejected = self._log(
            "rejected", f"{INPUT_TABLES[self.input_table]}, reason string"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        statuses_df = stage_statuses(batch_df)
        is_accepted = col("status") == OK
        counts_df = statuses_df.withColumns(
            {
                "payload_id": when(is_accepted, col("payload_id")),
                "accepted": is_accepted.cast("long"),
                "rejected": (~is_accepted).cast("long"),
            }
        )
        months_df = latest_month_ends(batch_df, statuses_df)
        series_df = latest_accepted_payload_ids(statuses_df).join(
            months_df, [*SERIES_KEY, "payload_id"], "left"
        )
        run_concurrently(
            self.spark,
            lambda: self.month_ends.merge(stage(series_df), batch_id),
            lambda: self.tallies.merge(counts_df, batch_id),
            lambda: self.rejected.append(rejected_payloads(statuses_df), batch_id),
        )

    def result(self) -> DataFrame:
        grouped_by_series = self.month_ends.read().groupBy(SERIES_KEY)
        summary_df = grouped_by_series.agg(
            count("date").alias("months_stored"),
            F.max("date").alias("last_month_end"),
            max_by("close", "date").alias("last_close"),
        )
        counts_df = self.tallies.read().select(
            *SERIES_KEY, "accepted", "rejected", "payload_id"
        )
        return counts_df.join(summary_df, SERIES_KEY, "left").fillna(
            {"months_stored": 0}
        )


class CsvLoad(StreamJob):
    """Loads incoming CSV files into ``prices`` and logs invalid input to ``rejects``.

    Each row stores its ``load_order``, so a late file from the old directory tree cannot overwrite
    data from the new one.
    """

    input_table = "bar_files"

    def __init__(self, spark: SparkSession, output: str, layout: Layout = Layout()):
        super().__init__(spark, output)
        self.prices = self._table(
            "prices",
            f"{PRICE_TABLE_SCHEMA}, tree string, load_order bigint",
            layout.by_ticker_and_time("date"),
            make_latest_combiner(PRICE_KEY, "load_order"),
        )
        self.rejects = self._log(
            "rejects", "path string, problem string, line_no int, bad_line string"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scan = scan_csv(batch_df).staged()
        run_concurrently(
            self.spark,
            lambda: self.prices.merge(with_stored_prices(ordered_bars(scan)), batch_id),
            lambda: self.rejects.append(scan.rejects(), batch_id),
        )

    def result(self) -> DataFrame:
        return self.prices.read().drop("load_order")


class FolderLoad(CsvLoad):
    """A ``CsvLoad`` that polls ``root`` for new files. Start it on ``create_trigger_stream``.

    Spark's file source skips zero-byte files and names starting with ``_`` or ``.``, such as
    ``_DJI.csv``. Each batch therefore lists the CSV directories itself, logs new paths to
    ``arrivals`` and loads them. Each path is processed once, so files must arrive by atomic rename.
    """

    def __init__(
        self, spark: SparkSession, output: str, root: str, layout: Layout = Layout()
    ):
        super().__init__(spark, output, layout)
        self.root = root
        self.arrivals = self._log("arrivals", "path string, size bigint")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_files_df = stage(
            list_files(self.spark, self.root).join(self.arrivals.read(), "path", "anti")
        )
        if self.arrivals.has(batch_id) or not new_files_df.isEmpty():
            batch_files_df = self.arrivals.append(new_files_df, batch_id)
            super().write_batch(
                locate_escaped(with_contents(batch_files_df, self.root)), batch_id
            )


class QuestionRetrieval(StreamJob):
    """Appends incoming ``questions`` with their tags and nearest rules, ready for a chat model."""

    input_table = "user_questions"

    def __init__(self, spark: SparkSession, output: str, retriever: RuleRetriever):
        super().__init__(spark, output)
        self.retriever = retriever
        self.questions = self._log(
            "questions",
            "question_id bigint, question string, rule_ids array<bigint>, wants_chart boolean, "
            "wants_ranking boolean, subject string",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return tag_questions(stream_df.select("question_id", "question", "embedding"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.questions.append(self.retriever.attach(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.questions.read()


def _merge_payload_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(SERIES_KEY).agg(
        F.max("payload_id").alias("payload_id"),
        F.sum("accepted").alias("accepted"),
        F.sum("rejected").alias("rejected"),
    )


def _get_latest_payload_rows(month_ends: DataFrame) -> DataFrame:
    """Return all rows with each series' highest ``payload_id``, bounded at one row per month."""
    payload_rank = rank().over(
        Window.partitionBy(SERIES_KEY).orderBy(desc("payload_id"))
    )
    return month_ends.withColumn("age", payload_rank).filter("age = 1").drop("age")
