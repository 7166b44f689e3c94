"""Shared CLI options and helpers that resolve them to tables, sources and models."""

from __future__ import annotations

import inspect
import pkgutil
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.periods import EPOCH, previous_month_end
from barloom.markets import MARKETS, UNITED_STATES
from barloom.operators.compare import TOLERANCE
from barloom.operators.fetch import BOTH, FALLBACK, PRIMARY, SCHEDULES, Fetcher
from barloom.operators.master import union_sheets, unify_master, select_ticker_universe
from barloom.operators.prompts import starter_rules
from barloom.operators.resample import HISTORY_START
from barloom.plans.price_table import open_price_table
from barloom.queries.catalog import QUERIES
from barloom.sources import filesystem
from barloom.sources.csv_tree import read_trees
from barloom.sources.layout import PERIODS, Layout
from barloom.sources.models import ChatModel, LiveChat
from barloom.sources.prices import LiveBars, LiveCharts
from barloom.sources.stand_ins import CODE_POINT_EMBEDDER
from barloom.sources.tables import read_any
from barloom.sources.versioned import VersionedTable
from barloom.streaming import bars, ingest, monitors

STREAM_JOBS = {
    "bar-upsert": bars.BarUpsert,
    "monthly-change": bars.MonthlyChange,
    "revision-alerts": bars.RevisionAlerts,
    "payload-ingest": ingest.PayloadIngest,
    "csv-load": ingest.FolderLoad,
    "freshness": monitors.SeriesFreshness,
    "failure-rate": monitors.FetchFailureRate,
}


def plug_in(name: str) -> object:
    """Import and return the object referenced by ``module:attribute``."""
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(str(error)) from error


def _required_option(help_text: str, **kwargs) -> dict:
    return {"required": True, "help": help_text, **kwargs}


def _optional_option(help_text: str, default=None, **kwargs) -> dict:
    return {"default": default, "help": help_text, **kwargs}


_TABLE_HELP = "Parquet, a .csv file or table:NAME"
_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_PLUGIN_ARG = {"type": plug_in, "metavar": "MODULE:NAME"}

OPTIONS = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "a query from `barloom list`",
    },
    "job": {"choices": STREAM_JOBS},
    "symbols": {"nargs": "+", "help": "tickers, spelled as in the master"},
    "statement": {"help": "one query over stock_data and stock_monthly_change"},
    "question": {"help": "a question in Chinese or English"},
    "path": {"help": "the folder of a table that a job has stored"},
    "new_file": {"help": "the newer CSV file"},
    "old_file": {"help": "the older CSV file"},
    "period": {"choices": PERIODS, "help": "the span of time in each partition"},
    "question_id": {"type": int},
    "--data": _required_option("the folder of input tables"),
    "--set": _optional_option(
        "a parameter of the query", [], action="append", metavar="NAME=VALUE"
    ),
    "--output": _required_option("the folder for the job's results and progress"),
    "--run-day": _optional_option(
        "default: today in UTC", datetime.now(UTC).date(), **_DATE_ARG
    ),
    "--start": _optional_option("the first day to fetch", EPOCH, **_DATE_ARG),
    "--tickers": _required_option(f"the ticker list: {_TABLE_HELP}"),
    "--ticker-column": _optional_option("its column of tickers", "ticker"),
    "--market": _optional_option(
        "the market that they belong to", UNITED_STATES, choices=MARKETS
    ),
    "--ticker": _optional_option("compare only this ticker"),
    "--master": _required_option(
        f"the symbol master: {_TABLE_HELP}, or sheets:FOLDER of <market>.csv exports"
    ),
    "--names-from": _optional_option(
        "a symbol master, by which file stems are read as its tickers"
    ),
    "--old": _required_option("the folder of the old CSV tree"),
    "--new": _required_option("the folder of the new CSV tree"),
    "--manifest": {
        "action": "store_true",
        "help": "list the files instead of their bars",
    },
    "--repaired": _required_option("the folder for the repaired CSV tree"),
    "--baseline": _required_option("the folder for next month's old CSV tree"),
    "--purge-to": _optional_option(
        "a new folder for the tree without its stale series"
    ),
    "--threshold": _optional_option("how many differences flag a series", 1, type=int),
    "--tolerance": _optional_option(
        "closes nearer than this are the same", TOLERANCE, type=float
    ),
    "--payloads": _required_option("JSON replies: Parquet or table:NAME"),
    "--bars": _required_option("fetched daily bars: Parquet or table:NAME"),
    "--ledgers": _required_option("the folder of failure ledgers"),
    "--history": _optional_option(
        "the primary source: history(ticker, start, end)", **_PLUGIN_ARG
    ),
    "--chart-endpoint": _optional_option("the URL of the fallback source"),
    "--mode": _optional_option("which sources to try", BOTH, choices=SCHEDULES),
    "--connections": _optional_option("calls to a price source at a time", 8, type=int),
    "--pause": _optional_option("seconds of rest after each call", 0.5, type=float),
    "--prices": _required_option("the folder of the price table"),
    "--start-from": _optional_option(
        "Parquet data that a new price table starts out with"
    ),
    "--period": _optional_option(
        "the span of a new table's partitions", Layout.period, choices=PERIODS
    ),
    "--buckets": _optional_option(
        "a new table's partitions per period", Layout.buckets, type=int
    ),
    "--resumable": {
        "action": "store_true",
        "help": "skip files that --output records as loaded",
    },
    "--database": _optional_option(
        "the catalog database of the table and its view", "barloom"
    ),
    "--rules": _optional_option(
        "rule_id and text, as Parquet or table:NAME; default: a starter set"
    ),
    "--index": _required_option("the folder of the rule index"),
    "--questions": _required_option(
        "question_id and question, as Parquet or table:NAME"
    ),
    "--embedder": _optional_option(
        "an Embedder; default: an offline one", CODE_POINT_EMBEDDER, **_PLUGIN_ARG
    ),
    "--chat": _required_option(
        "a chat model, or a function from prompt to reply", **_PLUGIN_ARG
    ),
    "--max-seconds": _optional_option(
        "cancel a statement after this long; default: never", type=float
    ),
    "--input": _required_option(
        "where Parquet files land; for csv-load, the folder of both CSV trees"
    ),
    "--interval": _optional_option(
        "keep running, with a batch per e.g. '1 minute'; default: catch up"
    ),
    "--show": _optional_option("how many rows of the result to print", 20, type=int),
    "--save": _optional_option("a new folder for the whole result, as Parquet"),
}


@dataclass(frozen=True)
class Inputs:
    """Resolves parsed CLI arguments to tables, sources and models."""

    spark: SparkSession
    args: Namespace

    def symbols(self) -> DataFrame:
        tickers_df = read_any(self.spark, self.args.tickers)
        return select_ticker_universe(
            tickers_df, self.args.ticker_column, self.args.market
        )

    def master(self, source: str | None = None) -> DataFrame:
        source = source or self.args.master
        scheme, _, directory = source.partition(":")
        if scheme != "sheets":
            return unify_master(read_any(self.spark, source))
        sheets = {
            market: read_any(self.spark, f"{directory}/{market}.csv")
            for market in MARKETS
        }
        return unify_master(union_sheets(sheets))

    def trees(self, old_dir: str | None = None) -> DataFrame:
        """Read the files in the new tree and ``old_dir``. One may be missing, as on a first run."""
        directories = [directory for directory in (old_dir, self.args.new) if directory]
        if not any(
            filesystem.exists(self.spark, directory) for directory in directories
        ):
            raise FileNotFoundError(f"no CSV tree at {' or '.join(directories)}")
        return read_trees(self.spark, old_dir, self.args.new)

    def primary(self) -> LiveBars:
        """Build the primary source, which fetches through the day before the run date."""
        if self.args.history is None:
            raise ArgumentTypeError("this needs a primary source: pass --history")
        return LiveBars(
            self.args.history, **self._calls_through(self.args.run_day - timedelta(1))
        )

    def fallback(self) -> LiveCharts:
        """Build the fallback source, which fetches through the previous month end."""
        if self.args.chart_endpoint is None:
            raise ArgumentTypeError(
                "this needs a fallback source: pass --chart-endpoint"
            )
        month_end = previous_month_end(self.args.run_day)
        return LiveCharts(self.args.chart_endpoint, **self._calls_through(month_end))

    def fetcher(self) -> Fetcher:
        schedule = SCHEDULES[self.args.mode]
        primary = self.primary() if PRIMARY in schedule else None
        return Fetcher(
            primary, self.fallback() if FALLBACK in schedule else None, schedule
        )

    def prices(self) -> VersionedTable:
        args = self.args
        return open_price_table(self.spark, args.prices, args.start_from, args.period)

    def rules(self) -> DataFrame:
        source = self.args.rules
        return read_any(self.spark, source) if source else starter_rules(self.spark)

    def chat(self) -> ChatModel:
        return (
            self.args.chat
            if hasattr(self.args.chat, "complete")
            else LiveChat(self.args.chat)
        )

    def parameters(self, query_fn: Callable) -> dict:
        """Parse the ``--set`` values, converting each to the type of its parameter's default."""
        parsers = {int: int, float: float, date: date.fromisoformat}
        _, _, *query_params = inspect.signature(query_fn).parameters.values()
        param_types = {param.name: type(param.default) for param in query_params}
        try:
            overrides = dict(setting.split("=", 1) for setting in self.args.set)
            return {
                name: parsers.get(param_types[name], str)(text)
                for name, text in overrides.items()
            }
        except (KeyError, ValueError) as error:
            raise ArgumentTypeError(
                f"bad --set ({error}); this query takes {list(param_types)}"
            ) from error

    def _calls_through(self, end_date: date) -> dict:
        rate_limits = {"connections": self.args.connections, "pause": self.args.pause}
        return {"start": HISTORY_START, "end": end_date, **rate_limits}
