"""Subcommand handlers. Each passes its options to a job and returns a DataFrame to display."""

from __future__ import annotations

import sys
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from barloom.cli.options import STREAM_JOBS, Inputs
from barloom.operators.compare import snapshot_diff
from barloom.plans.answers import Answers, answer_questions, chart_answers
from barloom.plans.checks import check_staleness, report_coverage
from barloom.plans.comparison import (
    compare_trees,
    compare_two_files,
    promote_snapshot,
    repair_snapshot,
)
from barloom.plans.download import download_daily, download_symbols, ingest_payloads
from barloom.plans.load import ResumableLoad, load_trees, load_under_master_tickers
from barloom.plans.mending import backfill_bars, merge_with_split_adjustment
from barloom.plans.monthly_run import MonthlyRun
from barloom.plans.price_table import change_period, publish, read_prices
from barloom.plans.retry import append_fail_list, retry_failed, retry_progress
from barloom.plans.rule_index import build_rule_index, read_rule_index
from barloom.plans.statements import SqlSandbox
from barloom.plans.table_audit import audit_table
from barloom.queries.catalog import QUERIES
from barloom.schemas import INPUT_TABLES
from barloom.sources.csv_tree import NEW_TREE, OLD_TREE, scan_csv
from barloom.sources.layout import Layout
from barloom.sources.ledgers import read_ledgers
from barloom.sources.tables import read_any
from barloom.sources.versioned import VersionedTable, read_stored_table
from barloom.streaming.ingest import FolderLoad
from barloom.streaming.runner import create_trigger_stream, read_parquet_stream

Command = Callable[[Namespace, Inputs], DataFrame]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}

_TICKER_OPTIONS = ("--tickers", "--ticker-column", "--market")
_PRIMARY_SOURCE_OPTIONS = ("--history", "--connections", "--pause", "--run-day")
_SOURCE_OPTIONS = (*_PRIMARY_SOURCE_OPTIONS, "--chart-endpoint", "--mode")
_SNAPSHOT_OPTIONS = ("--old", "--new")
_PRICE_OPTIONS = ("--prices", "--start-from", "--period")
_QA_OPTIONS = (
    "--prices",
    "--index",
    "--embedder",
    "--chat",
    "--max-seconds",
    "--output",
)


def command(*options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand accepting the given ``OPTIONS`` keys."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


@command(*_TICKER_OPTIONS, *_PRIMARY_SOURCE_OPTIONS, "--start", "--new", "--output")
def download(args: Namespace, inputs: Inputs) -> DataFrame:
    """Download the daily history of every listed ticker into the new CSV tree."""
    symbols_df = inputs.symbols()
    source = inputs.primary()
    return download_daily(
        symbols_df, source, args.new, args.output, args.run_day, args.start, args.market
    )


@command("symbols", "--master", *_SOURCE_OPTIONS, "--new", "--output")
def fetch(args: Namespace, inputs: Inputs) -> DataFrame:
    """Download month-end rows for the given symbols that are active in the symbol master."""
    symbols_df = inputs.spark.createDataFrame(args.symbols, "string").toDF("ticker")
    return download_symbols(
        symbols_df, inputs.master(), inputs.fetcher(), args.new, args.output
    )


@command("--payloads", "--new", "--output")
def ingest(args: Namespace, inputs: Inputs) -> DataFrame:
    """Parse stored JSON responses into month-end series in the new CSV tree."""
    return ingest_payloads(read_any(inputs.spark, args.payloads), args.new, args.output)


@command("--ledgers", *_SOURCE_OPTIONS, "--names-from", "--new", "--output")
def retry(args: Namespace, inputs: Inputs) -> DataFrame:
    """Refetch the tickers in failure ledgers and write ledgers of the remaining failures."""
    ledgers_df = read_ledgers(inputs.spark, args.ledgers)
    master_df = inputs.master(args.names_from) if args.names_from else None
    outcomes_df = retry_failed(
        ledgers_df, inputs.fetcher(), args.new, args.output, master_df
    )
    return retry_progress(outcomes_df).orderBy("country", "round_no")


@command("--ledgers", "--master", "--run-day", "--output")
def fail_list(args: Namespace, inputs: Inputs) -> DataFrame:
    """Append the tickers in failure ledgers to the fail-list history."""
    ledgers_df = read_ledgers(inputs.spark, args.ledgers)
    return append_fail_list(
        ledgers_df, inputs.master(), f"{args.output}/fail_list", args.run_day
    )


@command(*_SNAPSHOT_OPTIONS, "--manifest")
def read(args: Namespace, inputs: Inputs) -> DataFrame:
    """Read two CSV trees as one typed table of bars, or list their files."""
    scan = scan_csv(inputs.trees(args.old))
    return scan.manifest() if args.manifest else scan.bars()


@command(*_SNAPSHOT_OPTIONS, "--threshold", "--run-day", "--output")
def compare(args: Namespace, inputs: Inputs) -> DataFrame:
    """Compare two CSV trees, and write the quality report and the ledger of flagged series."""
    scan = scan_csv(inputs.trees(args.old)).staged()
    compare_trees(scan, args.output, args.run_day, args.threshold)
    summary_df = read_stored_table(inputs.spark, f"{args.output}/summary")
    return summary_df.orderBy(desc("report_month"), "country")


@command(*_SNAPSHOT_OPTIONS, "--ticker", "--tolerance", "--run-day")
def diff(args: Namespace, inputs: Inputs) -> DataFrame:
    """Show the rows in which two CSV trees differ, without storing anything."""
    files_df = inputs.trees(args.old)
    scan = scan_csv(
        files_df.filter(col("ticker") == args.ticker) if args.ticker else files_df
    ).staged()
    new_df = scan.tree(NEW_TREE).lines
    old_df = scan.tree(OLD_TREE).lines
    diff_df = snapshot_diff(new_df, old_df, args.run_day, args.tolerance)
    return diff_df.orderBy("country", "ticker", "line_no")


@command("new_file", "old_file", "--tolerance", "--run-day")
def diff_files(args: Namespace, inputs: Inputs) -> DataFrame:
    """Show the rows in which any two CSV files differ."""
    diff_df, unreadable_df = compare_two_files(
        inputs.spark, args.new_file, args.old_file, args.run_day, args.tolerance
    )
    for file in unreadable_df.collect():
        print(f"barloom: cannot read {file.path}", file=sys.stderr)
    return diff_df.orderBy("line_no")


@command(*_SNAPSHOT_OPTIONS, "--baseline", "--threshold", "--run-day", "--output")
def promote(args: Namespace, inputs: Inputs) -> DataFrame:
    """Build next month's baseline CSV tree from validated new series, falling back to old ones."""
    files_df = inputs.trees(args.old)
    return promote_snapshot(
        files_df, args.baseline, args.output, args.run_day, args.threshold
    )


@command(*_SNAPSHOT_OPTIONS, "--repaired", "--threshold", *_SOURCE_OPTIONS, "--output")
def repair(args: Namespace, inputs: Inputs) -> DataFrame:
    """Refetch the series that a comparison flags, replace them and compare again."""
    files_df = inputs.trees(args.old)
    fetcher = inputs.fetcher()
    scan = scan_csv(files_df).staged()
    new_files_df = files_df.filter(col("tree") == NEW_TREE)
    new_df = scan.tree(NEW_TREE).lines
    old_df = scan.tree(OLD_TREE).lines
    return repair_snapshot(
        new_df,
        old_df,
        new_files_df,
        fetcher,
        args.repaired,
        args.output,
        args.run_day,
        args.threshold,
    )


@command("--new", "--master", "--run-day", "--output")
def coverage(args: Namespace, inputs: Inputs) -> DataFrame:
    """Report the number of expected, downloaded and up-to-date tickers per market."""
    scan = scan_csv(inputs.trees())
    return report_coverage(inputs.master(), scan, args.output, args.run_day).orderBy(
        "country"
    )


@command("--new", "--purge-to", "--run-day", "--output")
def stale(args: Namespace, inputs: Inputs) -> DataFrame:
    """List stale series and optionally write a CSV tree without them."""
    scan = scan_csv(inputs.trees())
    return check_staleness(scan, args.output, args.run_day, args.purge_to).orderBy(
        "country"
    )


@command(*_SNAPSHOT_OPTIONS, *_PRICE_OPTIONS, "--resumable", "--names-from", "--output")
def load(args: Namespace, inputs: Inputs) -> DataFrame:
    """Upsert both CSV trees into the price table, keyed on ticker and date."""
    files_df = inputs.trees(args.old)
    if args.resumable and args.names_from:
        raise ArgumentTypeError("pass --resumable or --names-from, not both")
    if args.resumable:
        ResumableLoad(inputs.prices(), args.output).run(files_df)
    elif args.names_from:
        master_df = inputs.master(args.names_from)
        load_under_master_tickers(
            scan_csv(files_df).staged(), master_df, inputs.prices(), args.output
        )
    else:
        load_trees(scan_csv(files_df).staged(), inputs.prices(), args.output)
    return read_stored_table(inputs.spark, f"{args.output}/audit")


@command(*_SNAPSHOT_OPTIONS, "--prices", "--output")
def audit(args: Namespace, inputs: Inputs) -> DataFrame:
    """Check a stored price table against two CSV trees, series by series."""
    scan = scan_csv(inputs.trees(args.old)).staged()
    return audit_table(scan, read_stored_table(inputs.spark, args.prices), args.output)


@command("--bars", "--payloads", "--output")
def backfill(args: Namespace, inputs: Inputs) -> DataFrame:
    """Backfill missing and invalid daily bars from stored JSON responses."""
    bars_df = read_any(inputs.spark, args.bars)
    payloads_df = read_any(inputs.spark, args.payloads)
    return backfill_bars(bars_df, payloads_df, args.output)


@command("--bars", *_PRICE_OPTIONS, "--output")
def adjust(args: Namespace, inputs: Inputs) -> DataFrame:
    """Merge fetched bars into the price table, rescaling history that predates a split."""
    merge_with_split_adjustment(
        inputs.prices(), read_any(inputs.spark, args.bars), args.output
    )
    return read_stored_table(inputs.spark, f"{args.output}/splits")


@command("period", "--prices")
def repartition(args: Namespace, inputs: Inputs) -> DataFrame:
    """Repartition the price table by a different time period."""
    return change_period(VersionedTable(inputs.spark, args.prices), args.period).read()


@command(*_PRICE_OPTIONS, "--database")
def view(args: Namespace, inputs: Inputs) -> DataFrame:
    """Register the price table and the view of monthly changes in the catalog."""
    return publish(inputs.prices(), args.database)


@command("statement", "--prices")
def sql(args: Namespace, inputs: Inputs) -> DataFrame:
    """Run one read-only query over the price table and its view."""
    return SqlSandbox(read_prices(inputs.spark, args.prices)).query(args.statement)


@command("--rules", "--embedder", "--index")
def index(args: Namespace, inputs: Inputs) -> DataFrame:
    """Embed the rules that are new or changed, and store the index."""
    return build_rule_index(inputs.rules(), args.embedder, args.index).select(
        "rule_id", "text"
    )


@command("--questions", *_QA_OPTIONS)
def answer(args: Namespace, inputs: Inputs) -> DataFrame:
    """Answer a table of questions and store the result rows, errors and chart points."""
    answers = _run_question_answering(
        read_any(inputs.spark, args.questions), args, inputs
    )
    return answers.outcomes.select(
        "question_id", "status", "row_count", "sql_text", "error"
    )


@command("question", *_QA_OPTIONS)
def ask(args: Namespace, inputs: Inputs) -> DataFrame:
    """Answer one question and show its result rows, or its status and error if there are none."""
    question_df = inputs.spark.range(1, 2).select(
        col("id").alias("question_id"), lit(args.question).alias("question")
    )
    answers = _run_question_answering(question_df, args, inputs)
    outcome_df = answers.outcomes.select("status", "sql_text", "error")
    return answers.rows_of(1) if outcome_df.first().status == "rows" else outcome_df


@command("question_id", "--output")
def answer_rows(args: Namespace, inputs: Inputs) -> DataFrame:
    """Show one question's stored result, preserving its column types and row order."""
    try:
        return Answers.open(inputs.spark, args.output).rows_of(args.question_id)
    except LookupError as error:
        raise ArgumentTypeError(str(error)) from error


@command(
    *_TICKER_OPTIONS,
    *_PRIMARY_SOURCE_OPTIONS,
    *_SNAPSHOT_OPTIONS,
    *_PRICE_OPTIONS,
    *(
        "--master",
        "--database",
        "--rules",
        "--embedder",
        "--questions",
        "--chat",
        "--output",
    ),
    "--max-seconds",
)
def monthly(args: Namespace, inputs: Inputs) -> DataFrame:
    """Run the monthly pipeline: download, view, compare, check, load, index and answer."""
    pipeline = MonthlyRun(
        symbols=inputs.symbols(),
        source=inputs.primary(),
        files=inputs.trees(args.old),
        master=inputs.master(),
        prices=inputs.prices(),
        database=args.database,
        rules=inputs.rules(),
        embedder=args.embedder,
        questions=read_any(inputs.spark, args.questions),
        chat=inputs.chat(),
        output=args.output,
        run_day=args.run_day,
        country=args.market,
        max_seconds=args.max_seconds,
    )
    return pipeline.run()


@command("job", "--input", "--interval", "--period", "--buckets", "--output")
def stream(args: Namespace, inputs: Inputs) -> DataFrame:
    """Run a streaming job over files arriving in the input directory."""
    job_cls = STREAM_JOBS[args.job]
    layout = Layout(args.period, args.buckets)
    if job_cls is FolderLoad:
        job = job_cls(inputs.spark, args.output, args.input, layout)
        stream_df = create_trigger_stream(inputs.spark)
    else:
        job = job_cls(inputs.spark, args.output, layout)
        stream_df = read_parquet_stream(
            inputs.spark, args.input, INPUT_TABLES[job.input_table]
        )
    job.start(stream_df, args.interval).awaitTermination()
    return job.result()


@command("name", "--data", "--set")
def query(args: Namespace, inputs: Inputs) -> DataFrame:
    """Run a named query over a directory of input tables."""
    query_fn = QUERIES[args.name]
    return query_fn(inputs.spark, args.data, **inputs.parameters(query_fn))


@command("path")
def show(args: Namespace, inputs: Inputs) -> DataFrame:
    """Show a table written by a job, or export it with --save."""
    return read_stored_table(inputs.spark, args.path)


def _run_question_answering(
    questions_df: DataFrame, args: Namespace, inputs: Inputs
) -> Answers:
    rule_index = read_rule_index(inputs.spark, args.index, args.embedder)
    prices_df = read_prices(inputs.spark, args.prices)
    chat_model = inputs.chat()
    answers = answer_questions(
        questions_df,
        rule_index,
        chat_model,
        prices_df,
        args.output,
        args.embedder,
        max_seconds=args.max_seconds,
    )
    chart_answers(answers, args.output)
    return answers
