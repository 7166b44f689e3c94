"""Entry point for the end-to-end monthly pipeline."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from barloom.functions.periods import report_month
from barloom.markets import UNITED_STATES
from barloom.plans.answers import REPLY_COMMITS, answer_questions
from barloom.plans.checks import report_coverage
from barloom.plans.comparison import compare_trees
from barloom.plans.download import download_daily
from barloom.plans.load import load_trees
from barloom.plans.price_table import publish, read_prices
from barloom.plans.rule_index import build_rule_index, read_rule_index
from barloom.sources.csv_tree import (
    NEW_TREE,
    CsvScan,
    locate_files,
    read_trees,
    scan_csv,
)
from barloom.sources.models import ChatModel, Embedder
from barloom.sources.prices import PriceSource
from barloom.sources.scratch import stage
from barloom.sources.versioned import VersionedTable, read_stored_table, overwrite_table

STAGES = ("download", "view", "compare", "check", "load", "index", "answer")


@dataclass
class MonthlyRun:
    """A monthly pipeline run. Each stage writes its results to its own folder under ``output``.

    ``files`` holds the two CSV trees, which are never modified: downloads are merged into a
    persisted copy that later stages read. Stages share only persisted results, so a restart with
    the same ``output`` resumes at the first incomplete stage. Progress is checkpointed per report
    month, so next month's run can reuse the same ``output``.
    """

    symbols: DataFrame
    source: PriceSource
    files: DataFrame
    master: DataFrame
    prices: VersionedTable
    database: str
    rules: DataFrame
    embedder: Embedder
    questions: DataFrame
    chat: ChatModel
    output: str
    run_day: date
    country: str = UNITED_STATES
    reply_commits: int = REPLY_COMMITS
    max_seconds: float | None = None

    def run(self, stop_after: str = STAGES[-1]) -> DataFrame:
        """Run pending stages and return (stage_no, stage, items) for all completed stages."""
        checkpoint = VersionedTable(self.prices.spark, self._this_month("stages"))
        item_counts = checkpoint.mark("items", [])
        for stage_name in STAGES[len(item_counts) : STAGES.index(stop_after) + 1]:
            item_counts = [*item_counts, getattr(self, stage_name)()]
            checkpoint.write(self._progress(item_counts), marks={"items": item_counts})
        return checkpoint.read()

    def download(self) -> int:
        """Fetch the listed tickers into a copy of the CSV trees and return the number saved."""
        folder = self._this_month("download")
        tree_path = f"{folder}/{NEW_TREE}"
        report = download_daily(
            self.symbols,
            self.source,
            tree_path,
            folder,
            self.run_day,
            country=self.country,
        )
        downloaded = stage(read_trees(self.prices.spark, new=tree_path).drop("size"))
        unchanged = locate_files(self.files).join(downloaded, "path", "anti")
        overwrite_table(
            downloaded.unionByName(unchanged.select(downloaded.columns)),
            self._this_month("trees"),
        )
        return report.filter(col("status") == "saved").count()

    def view(self) -> int:
        """Publish the monthly change view and return its row count before the load."""
        return publish(self.prices, self.database).count()

    def compare(self) -> int:
        """Write the quality report and return the number of flagged series."""
        report = compare_trees(self._scan, f"{self.output}/compare", self.run_day)
        return report.filter(col("verdict") == "flagged").count()

    def check(self) -> int:
        """Write the coverage report and return the number of fresh series."""
        coverage = report_coverage(
            self.master, self._scan, f"{self.output}/check", self.run_day
        )
        return coverage.agg(F.sum("fresh")).first()[0]

    def load(self) -> int:
        """Load both trees, including flagged and stale series, and return the table's row count."""
        return load_trees(self._scan, self.prices, self._this_month("load")).count()

    def index(self) -> int:
        """Build the rule index and return the number of indexed rules."""
        return build_rule_index(
            self.rules, self.embedder, f"{self.output}/index"
        ).count()

    def answer(self) -> int:
        """Answer the questions from the loaded table and return the number of non-empty results."""
        rules = read_rule_index(
            self.prices.spark, f"{self.output}/index", self.embedder
        )
        answers = answer_questions(
            self.questions,
            rules,
            self.chat,
            read_prices(self.prices.spark, self.prices.path),
            f"{self.output}/answer",
            self.embedder,
            self.reply_commits,
            self.max_seconds,
        )
        return answers.outcomes.filter(col("status") == "rows").count()

    def _this_month(self, name: str) -> str:
        return f"{self.output}/{name}/{report_month(self.run_day)}"

    @cached_property
    def _scan(self) -> CsvScan:
        return scan_csv(
            read_stored_table(self.prices.spark, self._this_month("trees"))
        ).staged()

    def _progress(self, item_counts: list[int]) -> DataFrame:
        stage_index = col("id").cast("int")
        return self.prices.spark.range(0, len(item_counts), numPartitions=1).select(
            (stage_index + 1).alias("stage_no"),
            get(lit(list(STAGES)), stage_index).alias("stage"),
            get(lit(item_counts), stage_index).cast("long").alias("items"),
        )
