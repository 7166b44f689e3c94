"""Bulk ticker fetching with retries and a fallback source, giving one final status per ticker."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, when

from barloom.operators.keyed import earliest
from barloom.operators.resample import MIN_BARS, month_end_asof, month_end_last_valid
from barloom.schemas import BAR_VALUES
from barloom.sources.prices import PriceSource
from barloom.sources.scratch import stage

PRIMARY = "primary"
FALLBACK = "fallback"
BOTH = "both"

# The sources that each mode tries, in order, until one succeeds.
SCHEDULES = {
    PRIMARY: (PRIMARY,) * 3,
    FALLBACK: (FALLBACK,),
    BOTH: (PRIMARY, FALLBACK) * 3,
}

_USAGE_COLUMNS = {PRIMARY: "primary_used", FALLBACK: "fallback_used"}
_OUTCOME_COLUMNS = ["status", "source", "reply_id", "error", "bar_count"]


@dataclass(frozen=True)
class Fetcher:
    """Fetches prices from two sources according to a retry ``schedule``; see ``SCHEDULES``."""

    primary: PriceSource | None = None
    fallback: PriceSource | None = None
    schedule: Sequence[str] = SCHEDULES[BOTH]

    def __post_init__(self):
        for name in self.schedule:
            if name not in _USAGE_COLUMNS or getattr(self, name) is None:
                raise ValueError(f"the schedule needs a {name} source")

    def fetch(self, tickers: DataFrame, round_no: int = 1) -> DataFrame:
        """Run the retry schedule for each of the distinct ``tickers``, preserving other columns.

        The first successful attempt is final: ``status`` is ``ok``, or ``too_short`` for fewer
        than two bars, and ``source``, ``reply_id`` and ``bar_count`` describe the response. If all
        attempts fail, ``status`` is ``failed``, with the last ``error``. ``primary_used`` and
        ``fallback_used`` count the attempts made. To continue retrying, pass result rows back in
        with the next ``round_no``.

        Live sources are queried one step at a time, only for tickers that are still failing. If
        every source is ``free_to_ask``, the schedule runs as one batch, which saves a job per step.
        """
        pending = tickers.drop(*_OUTCOME_COLUMNS).withColumns(
            {
                column: lit(0)
                for column in _USAGE_COLUMNS.values()
                if column not in tickers.columns
            }
        )
        single_batch = all(getattr(self, name).free_to_ask for name in self.schedule)
        first_batch, *retry_batches = (
            [self.schedule] if single_batch else [[s] for s in self.schedule]
        )
        outcomes = self._try(pending, first_batch, round_no)
        completed = []
        for batch in retry_batches:
            pending = outcomes.filter(F.col("error").isNotNull()).drop(
                *_OUTCOME_COLUMNS
            )
            if pending.isEmpty():
                break
            completed.append(outcomes.filter(F.col("error").isNull()))
            outcomes = self._try(pending, batch, round_no)
        return self._union([outcomes, *completed])

    def bars(self, statuses: DataFrame) -> DataFrame:
        """Return the daily bars of the tickers whose ``fetch`` status is ``ok``."""
        return self._union(self._bars(statuses, name) for name in self._sources())

    def month_ends(self, statuses: DataFrame) -> DataFrame:
        """Resample the bars to month ends: as-of for the primary, last valid for the fallback."""
        samplers = {PRIMARY: month_end_asof, FALLBACK: month_end_last_valid}
        sampled = (
            samplers[name](self._bars(statuses, name), "bar_no")
            for name in self._sources()
        )
        return self._union(sampled).select("ticker", "date", *BAR_VALUES)

    def _sources(self) -> list[str]:
        return list(dict.fromkeys(self.schedule))

    def _bars(self, statuses: DataFrame, source_name: str) -> DataFrame:
        succeeded = statuses.filter(
            (F.col("status") == "ok") & (F.col("source") == source_name)
        )
        return getattr(self, source_name).bars(succeeded.select("ticker", "reply_id"))

    def _try(
        self, pending: DataFrame, batch: Sequence[str], round_no: int
    ) -> DataFrame:
        """Run a batch of schedule steps and stage each ticker's first success or last failure."""
        sources = dict.fromkeys(batch)
        attempts = self._union(
            self._ask(pending, batch, name, round_no) for name in sources
        )
        is_success = F.col("error").isNull()
        precedence = when(is_success, F.col("step")).otherwise(
            2 * len(batch) + 1 - F.col("step")
        )
        is_too_short = F.col("bar_count") < MIN_BARS
        status = (
            when(~is_success, "failed").when(is_too_short, "too_short").otherwise("ok")
        )
        response_columns = {
            name: when(is_success, F.col(name))
            for name in ("source", "reply_id", "bar_count")
        }
        outcomes = earliest(attempts, ["ticker"], precedence).drop("step", "attempt")
        return stage(outcomes.withColumns({"status": status, **response_columns}))

    def _ask(
        self, pending: DataFrame, batch: Sequence[str], source_name: str, round_no: int
    ) -> DataFrame:
        """Query one source for its steps in ``batch``, with cumulative attempt counts per step."""
        steps = [
            struct(
                lit(step).alias("step"),
                *(
                    (F.col(col) + batch[:step].count(src)).alias(col)
                    for src, col in _USAGE_COLUMNS.items()
                ),
            )
            for step, source in enumerate(batch, start=1)
            if source == source_name
        ]
        passthrough_columns = [
            column
            for column in pending.columns
            if column not in _USAGE_COLUMNS.values()
        ]
        requests = pending.select(
            *passthrough_columns, inline(array(*steps))
        ).withColumns(
            {"source": lit(source_name), "attempt": F.col(_USAGE_COLUMNS[source_name])}
        )
        return getattr(self, source_name).ask(
            requests, round_no * self.schedule.count(source_name)
        )

    @staticmethod
    def _union(dfs) -> DataFrame:
        return reduce(DataFrame.unionByName, dfs)
