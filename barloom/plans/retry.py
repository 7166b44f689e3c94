"""Retry failed tickers in rounds and log failures to the fail list."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from barloom.functions.names import escape_file_name
from barloom.markets import SERIES_KEY, explode_markets
from barloom.operators.fetch import Fetcher
from barloom.operators.keyed import salted_join
from barloom.operators.master import enrich_failures, with_master_tickers
from barloom.schemas import BAR_VALUES
from barloom.sources.csv_tree import write_series
from barloom.sources.ledgers import DOWNLOAD_LEDGER, parse_ledgers, write_ledgers
from barloom.sources.scratch import stage
from barloom.sources.versioned import VersionedTable

# Maximum retry rounds for download ledgers and for all other ledgers.
DOWNLOAD_ROUNDS = 5
OTHER_ROUNDS = 3

FAIL_LIST_COLUMNS = [*SERIES_KEY, "attr1", "attr2", "logged_on"]


def retry_failed(
    ledgers: DataFrame,
    fetcher: Fetcher,
    tree_path: str,
    output: str,
    master: DataFrame | None = None,
) -> DataFrame:
    """Retry the tickers in ``ledgers`` in rounds, refetching only those that are still failing.

    Each ticker is fetched once per round, even if several ledgers list it. Recovered series are
    written to ``tree_path`` as month-end rows, and the ledgers are rewritten under
    ``output/ledgers`` with the remaining failures. Each round is checkpointed under ``output``, so
    a restart with the same ledgers resumes after the last completed round. Use a new ``output`` to
    retry the same ledgers from scratch.

    Comparison ledgers list file stems. If ``master`` is given, each stem is resolved to its ticker
    before the retry, e.g. ``BRK_B`` to ``BRK.B``.

    Returns one row per ledger, market and ticker.
    """
    spark = ledgers.sparkSession
    entries = _stage_ledger_entries(ledgers)
    if master is not None:
        resolved = with_master_tickers(entries, master, spread_by=["ledger_id"])
        entries = stage(resolved.select(entries.columns).distinct())
    retry_id = _fingerprint(
        ledgers, *fetcher.schedule, "stems" if master is None else "names"
    )
    attempts = VersionedTable(spark, f"{output}/attempts/{retry_id}", "round_no")
    for round_no in range(attempts.mark("round_no", 0) + 1, DOWNLOAD_ROUNDS + 1):
        prev_statuses = (
            attempts.read([round_no - 1]).drop("months")
            if round_no > 1
            else _retry_targets(entries)
        )
        statuses = _fetch_next_round(prev_statuses, fetcher, round_no)
        attempts.write(
            _with_month_end_rows(statuses, fetcher),
            [round_no],
            marks={"round_no": round_no},
        )

    months_written = (
        coalesce(array_size("months"), lit(0)).cast("long").alias("months_written")
    )
    outcomes = stage(_outcomes(entries, attempts.read(), months_written))
    recovered = outcomes.filter("recovered").select(SERIES_KEY).distinct()
    series = (
        attempts.read().join(recovered, "ticker").select(*SERIES_KEY, inline("months"))
    )
    write_series(series, tree_path)
    # Remove a ticker from its ledger only after its series has been written successfully.
    paths = ledgers.select(_ledger_path(ledgers))
    write_ledgers(paths, outcomes.filter("NOT recovered"), f"{output}/ledgers")
    return outcomes.drop("path", "round_limit")


def dry_run_retry(ledgers: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Return the outcomes of ``retry_failed`` without writing any series or ledgers."""
    entries = _stage_ledger_entries(ledgers)
    attempts = statuses = _fetch_next_round(_retry_targets(entries), fetcher, 1)
    for round_no in range(2, DOWNLOAD_ROUNDS + 1):
        statuses = _fetch_next_round(statuses, fetcher, round_no)
        attempts = attempts.unionByName(statuses)
    return _outcomes(entries, attempts)


def retry_progress(outcomes: DataFrame) -> DataFrame:
    """Count starting failures, attempts, recoveries and remaining failures per market and round.

    ``outcomes`` is the result of ``retry_failed`` or ``dry_run_retry``.
    """
    counts = outcomes.groupBy("country", "recovered", "rounds_used").count()
    markets = outcomes.sparkSession.range(0, 1, numPartitions=1).select(
        explode_markets()
    )
    recovered = col("recovered")
    rounds_used = col("rounds_used")
    round_no = col("round_no")
    conditions = {
        "failing_before": ~recovered | (rounds_used >= round_no),
        "attempted": rounds_used >= round_no,
        "recovered": recovered & (rounds_used == round_no),
        "failing_after": ~recovered | (rounds_used > round_no),
    }
    totals = (
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return (
        counts.unionByName(markets, allowMissingColumns=True)
        .withColumn("round_no", explode(sequence(lit(1), lit(DOWNLOAD_ROUNDS))))
        .groupBy("country", "round_no")
        .agg(*totals)
    )


def append_fail_list(
    ledgers: DataFrame,
    master: DataFrame,
    path: str,
    run_day: date,
    start_from: DataFrame | None = None,
) -> DataFrame:
    """Append all ledger entries, enriched with two master attributes, to the fail list at ``path``.

    A new list is seeded from ``start_from``, with ``appended`` set to false. Each append writes a
    partition keyed by run day and ledger fingerprint, so existing rows are never rewritten and
    reruns are idempotent. Returns the full list.
    """
    fail_list = VersionedTable(ledgers.sparkSession, path, "batch")
    if start_from is not None and not fail_list.exists():
        fail_list.write(_fail_list_rows(start_from, "start", appended=False))
    batch_id = f"{run_day:%Y%m%d}-{_fingerprint(ledgers)}"
    if batch_id not in fail_list.partitions():
        entries = enrich_failures(
            parse_ledgers(ledgers.select("ledger_id", "content")), master
        )
        dated_entries = entries.withColumn("logged_on", lit(int(f"{run_day:%Y%m%d}")))
        fail_list.write(
            _fail_list_rows(dated_entries, batch_id, appended=True), [batch_id]
        )
    return fail_list.read().drop("batch")


def _fingerprint(ledgers: DataFrame, *settings: str) -> str:
    """Hash the ledgers and settings to distinguish a restart from a new run."""
    row_hash = xxhash64("ledger_id", "file_name", "content", *map(lit, settings))
    return ledgers.agg(F.hex(bit_xor(row_hash))).first()[0] or "0"


def _fail_list_rows(df: DataFrame, batch_id: str, appended: bool) -> DataFrame:
    return df.select(
        *FAIL_LIST_COLUMNS,
        lit(appended).alias("appended"),
        lit(batch_id).alias("batch"),
    )


def _ledger_path(ledgers: DataFrame) -> Column:
    """Return a file ledger's relative path, or ``<ledger_id>/<file_name>`` for a table ledger."""
    if "path" in ledgers.columns:
        return col("path")
    return concat_ws("/", "ledger_id", escape_file_name(col("file_name"))).alias("path")


def _stage_ledger_entries(ledgers: DataFrame) -> DataFrame:
    round_limit = when(col("file_name") == DOWNLOAD_LEDGER, DOWNLOAD_ROUNDS).otherwise(
        OTHER_ROUNDS
    )
    ledgers_with_limits = ledgers.select(
        "ledger_id", _ledger_path(ledgers), round_limit.alias("round_limit"), "content"
    )
    return stage(parse_ledgers(ledgers_with_limits).drop("entry_no").distinct())


def _retry_targets(entries: DataFrame) -> DataFrame:
    round_limit = F.max("round_limit").alias("round_limit")
    return (
        entries.groupBy("ticker").agg(round_limit).withColumn("status", lit("failed"))
    )


def _fetch_next_round(
    prev_statuses: DataFrame, fetcher: Fetcher, round_no: int
) -> DataFrame:
    pending = prev_statuses.filter(
        (col("status") != "ok") & (col("round_limit") >= round_no)
    )
    return fetcher.fetch(pending.withColumn("round_no", lit(round_no)), round_no)


def _with_month_end_rows(statuses: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Nest each response's month-end rows, one per month, so a round is written in one commit."""
    months = collect_list(struct("date", *BAR_VALUES)).alias("months")
    series = fetcher.month_ends(statuses).groupBy("ticker").agg(months)
    return statuses.join(series, "ticker", "left")


def _outcomes(
    entries: DataFrame, attempts: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Join each entry to its ticker's successful round, or else its ledger's last allowed round."""
    rounds = attempts.select(
        "ticker",
        (col("status") == "ok").alias("recovered"),
        col("round_no").alias("rounds_used"),
        coalesce("error", "status").alias("last_status"),
        *extra_columns,
    )
    rounds_used = col("rounds_used")
    round_limit = col("round_limit")
    joined = salted_join(entries, rounds, ["ticker"], "inner", spread_by=["ledger_id"])
    return joined.filter(
        (rounds_used == round_limit) | (col("recovered") & (rounds_used < round_limit))
    )
