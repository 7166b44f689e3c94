"""Price sources with a common DataFrame-based interface.

Live sources call a service from the executors and stage every response immediately, so recomputing
a plan never repeats a call. Recorded sources replay earlier calls by joining against a call log,
for backfills, audits and tests.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial, reduce
from threading import Lock
from typing import ClassVar

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    col,
    concat,
    expr,
    lit,
    nullif,
    posexplode,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from barloom.functions.cells import (
    cell_day,
    parse_bar_columns,
    nullify_non_finite_prices,
)
from barloom.functions.names import percent_encode
from barloom.functions.periods import day_start_epoch_seconds, day_end_epoch_seconds
from barloom.operators.keyed import first_n_per_key, salted_join
from barloom.schemas import BAR_SCHEMA, BAR_VALUES
from barloom.sources.csv_tree import HEADERS
from barloom.sources.payloads import OK, check_payloads, payload_bars
from barloom.sources.scratch import stage
from barloom.sources.services import call_per_row, format_error, http_get

NO_REPLY = "no_reply"
EXAMPLE_CHART_ENDPOINT = "https://quotes.example.invalid/chart"

_BAR_COLUMNS = ["ticker", "bar_no", "date", *BAR_VALUES]
_BAR_SCHEMA = f"ticker string, bar_no bigint, {BAR_SCHEMA}"
_OUTCOME_COLUMNS = ["reply_id", "error", "bar_count"]


@dataclass(kw_only=True)
class PriceSource(ABC):
    """A service that returns a ticker's daily bars from ``start`` through ``end``, if set."""

    start: date | None = None
    end: date | None = None

    # True if requests have no cost or side effects, so attempts can be made speculatively.
    free_to_ask: ClassVar[bool] = False

    def within(self, start: date, end: date) -> PriceSource:
        """Return a copy of this source for the given inclusive date range."""
        return replace(self, start=start, end=end)

    @abstractmethod
    def ask(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        """Request each (``ticker``, ``attempt``) and add ``reply_id``, ``error`` and ``bar_count``.

        ``attempt`` is the ticker's attempt number for this source, up to ``max_attempts``. Failures
        are reported as a non-null ``error``, never raised.
        """

    @abstractmethod
    def bars(self, responses: DataFrame) -> DataFrame:
        """Return the bars for each (``ticker``, ``reply_id``); ``bar_no`` gives response order."""

    def _covers(self, day: Column) -> Column:
        return (
            day.between(self.start, self.end)
            if self.start and self.end
            else day.isNotNull()
        )


@dataclass
class _RecordedSource(PriceSource):
    """Base class for replay sources. Stages a compact call log once to serve all attempts."""

    free_to_ask: ClassVar[bool] = True

    _log: DataFrame | None = field(default=None, init=False, repr=False)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False)

    @abstractmethod
    def _outcomes(self) -> DataFrame:
        """Return ``ticker``, ``reply_id``, ``error`` and ``bar_count`` for every recorded call."""

    def _calls(self) -> DataFrame:
        with self._lock:
            if self._log is None:
                self._log = stage(self._outcomes())
        return self._log

    def ask(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        attempts = first_n_per_key(
            self._calls(), ["ticker"], ["reply_id"], max_attempts, "attempt"
        )
        error = when(col("reply_id").isNull(), NO_REPLY).otherwise(col("error"))
        return requests.join(attempts, ["ticker", "attempt"], "left").withColumn(
            "error", error
        )


@dataclass
class RecordedBars(_RecordedSource):
    """Replays ``calls`` and their ``deliveries``: a ticker's nth attempt maps to its nth call."""

    calls: DataFrame
    deliveries: DataFrame

    def bars(self, responses: DataFrame) -> DataFrame:
        keys = responses.select("ticker", "reply_id")
        salt_args = {"sized_by": self._calls(), "weight": "bar_count"}
        bars = salted_join(
            self._delivered(), keys, ["reply_id"], "inner", ["bar_no"], **salt_args
        )
        return nullify_non_finite_prices(bars.select(_BAR_COLUMNS)).distinct()

    def _outcomes(self) -> DataFrame:
        # Exact distinct count using bitmaps: a response's bar IDs are dense, so pack 64 per row.
        bar_counts = (
            self._delivered()
            .groupBy("reply_id", shiftright("bar_no", 6))
            .agg(expr("bit_or(shiftleft(1L, int(bar_no & 63))) AS ids"))
            .groupBy("reply_id")
            .agg(F.sum(bit_count("ids")).alias("bar_count"))
        )
        calls = self.calls.select("ticker", col("call_id").alias("reply_id"), "error")
        return calls.join(bar_counts, "reply_id", "left").fillna({"bar_count": 0})

    def _delivered(self) -> DataFrame:
        return self.deliveries.where(self._covers(col("date"))).select(
            col("call_id").alias("reply_id"),
            col("bar_id").alias("bar_no"),
            "date",
            *BAR_VALUES,
        )


@dataclass
class RecordedCharts(_RecordedSource):
    """Replays JSON ``payloads``: a ticker's nth attempt maps to its nth payload."""

    payloads: DataFrame

    def bars(self, responses: DataFrame) -> DataFrame:
        matched = self._replies().join(responses, "reply_id", "semi")
        return _chart_bars(matched).where(self._covers(col("date")))

    def _outcomes(self) -> DataFrame:
        return _chart_outcomes(self._replies()).select("ticker", *_OUTCOME_COLUMNS)

    def _replies(self) -> DataFrame:
        return self.payloads.withColumnRenamed("payload_id", "reply_id")


@dataclass(kw_only=True)
class _LiveSource(PriceSource):
    """Runs up to ``connections`` concurrent calls, sleeping ``pause`` seconds after each."""

    start: date = field()
    end: date = field()
    connections: int = 8
    pause: float = 0.0
    _stored: list[DataFrame] = field(default_factory=list, init=False, repr=False)

    def bars(self, responses: DataFrame) -> DataFrame:
        if not self._stored:
            return responses.where(lit(False)).to(StructType.fromDDL(_BAR_SCHEMA))
        staged = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), self._stored
        )
        matched = staged.join(responses, ["ticker", "reply_id"], "semi")
        return self._unpack(matched).where(self._covers(col("date")))

    def _call(
        self, requests: DataFrame, input_column: str, func: Callable, schema: str
    ) -> DataFrame:
        numbered = requests.withColumn("reply_id", lit(len(self._stored)).cast("long"))
        partitioned = numbered.repartition(self.connections, "ticker")
        self._stored.append(
            stage(call_per_row(partitioned, input_column, func, schema, self.pause))
        )
        return self._stored[-1]

    @abstractmethod
    def _unpack(self, staged: DataFrame) -> DataFrame:
        """Extract the bars from staged responses."""


@dataclass
class LiveBars(_LiveSource):
    """Calls ``history(ticker, start, end)``, which returns a pandas DataFrame or raises.

    Column names match the CSV headers, and ``Date`` may be the index. Values are parsed with the
    same rules as CSV values, so missing columns and invalid values become null.
    """

    history: Callable[[str, date, date], pd.DataFrame | None]

    def ask(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        func = partial(_history_reply, self.history, self.start, self.end)
        fields = ", ".join(f"{name}: string" for name in HEADERS)
        staged = self._call(
            requests, "ticker", func, f"error string, lines array<struct<{fields}>>"
        )
        in_range = F.filter("lines", lambda line: self._covers(cell_day(line["date"])))
        outcomes = staged.withColumn("bar_count", array_size(in_range).cast("long"))
        return outcomes.select(*requests.columns, *_OUTCOME_COLUMNS)

    def _unpack(self, staged: DataFrame) -> DataFrame:
        lines = staged.select("ticker", posexplode("lines").alias("at", "line"))
        parsed = parse_bar_columns(lambda name: col("line")[name])
        return lines.withColumns({"bar_no": col("at").cast("long"), **parsed}).select(
            _BAR_COLUMNS
        )


@dataclass
class LiveCharts(_LiveSource):
    """Fetches JSON charts from ``endpoint`` using ``get(url)``, which returns (status, body)."""

    endpoint: str
    get: Callable[[str], tuple[int | None, str | None]] = http_get

    def ask(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        planned = plan_requests(requests, self.start, self.end, self.endpoint)
        func = partial(_http_reply, self.get)
        staged = self._call(planned, "url", func, "http_status int, body string")
        return _chart_outcomes(staged).select(*requests.columns, *_OUTCOME_COLUMNS)

    def _unpack(self, staged: DataFrame) -> DataFrame:
        return _chart_bars(staged)


def plan_requests(
    tickers: DataFrame, start: date, end: date, endpoint: str = EXAMPLE_CHART_ENDPOINT
) -> DataFrame:
    """Add each ticker's daily chart ``url`` and the date range as UTC epoch seconds."""
    period1 = day_start_epoch_seconds(start)
    period2 = day_end_epoch_seconds(end)
    query = f"?period1={period1}&period2={period2}&interval=1d&events=div%2Csplits"
    url = concat(
        lit(f"{endpoint.rstrip('/')}/"), percent_encode(col("ticker")), lit(query)
    )
    return tickers.withColumns(
        {
            "period1": lit(period1).cast("long"),
            "period2": lit(period2).cast("long"),
            "url": url,
        }
    )


def _chart_outcomes(payloads: DataFrame) -> DataFrame:
    return check_payloads(payloads).withColumn("error", nullif(col("status"), lit(OK)))


def _chart_bars(payloads: DataFrame) -> DataFrame:
    bars = payload_bars(check_payloads(payloads), keep=["ticker"])
    return bars.withColumn("bar_no", col("position").cast("long")).select(_BAR_COLUMNS)


def _history_reply(history: Callable, start: date, end: date, ticker: str) -> dict:
    try:
        pdf = history(ticker, start, end)
        if pdf is None:
            return {"error": None, "lines": []}
        if HEADERS["date"] not in pdf.columns:
            pdf = pdf.rename_axis(HEADERS["date"]).reset_index()
        values = pdf.reindex(columns=list(HEADERS.values())).astype(str)
        return {
            "error": None,
            "lines": values.set_axis(list(HEADERS), axis=1).to_dict("records"),
        }
    except Exception as error:
        return {"error": format_error(error), "lines": None}


def _http_reply(get: Callable, url: str) -> dict:
    try:
        status, body = get(url)
    except Exception as error:
        status, body = None, format_error(error)
    return {"http_status": status, "body": body}
