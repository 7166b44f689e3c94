"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

import pyarrow.parquet as pq
import pytest
from barloom.queries.catalog import QUERIES
from barloom.queries.expected import expected_sql
from barloom.schemas import INPUT_TABLES
from barloom.sources.versioned import read_stored_table
from barloom.streaming.bars import BarUpsert, MonthlyChange, RevisionAlerts
from barloom.streaming.ingest import FolderLoad, PayloadIngest
from barloom.streaming.runner import read_parquet_stream
from tests.inputs import (
    EdgeCaseTableGenerator,
    make_bar,
    make_chart_body,
    payload,
    write_tables,
)
from tests.support import (
    make_arrow_table,
    assert_same_table,
    connect_duckdb,
    rows_of,
    stop_before_commit,
)

# Each job crashes just before committing its second micro-batch to the table listed below.
# Table creation also counts as a commit, except for log tables.
LOG_TABLES = ("rejects", "questions")
CRASH_TABLE_BY_JOB = {
    "stream_bar_upsert": "prices",
    "stream_monthly_change": "monthly",
    "stream_revision_alerts": "alerts",
    "stream_payload_ingest": "month_ends",
    "stream_csv_load": "rejects",
    "stream_ticker_freshness": "series",
    "stream_fetch_failure_rate": "hours",
    "stream_question_retrieval": "questions",
}
KEYS_BY_TABLE = {
    "prices": "ticker date",
    "monthly": "ticker month_start_date",
    "alerts": "ticker date",
    "month_ends": "country ticker date",
    "series": "country ticker",
    "hours": "country window_start",
}


@pytest.mark.parametrize("name", CRASH_TABLE_BY_JOB)
def test_restart_does_not_lose_or_duplicate_rows(spark, tmp_path, out, name):
    input_dir = write_tables(tmp_path / "in", EdgeCaseTableGenerator(seed=6).build())
    with stop_before_commit(
        CRASH_TABLE_BY_JOB[name], nth=2 if CRASH_TABLE_BY_JOB[name] in LOG_TABLES else 3
    ):
        QUERIES[name](spark, input_dir, out)
    commits_dir = tmp_path / "out" / "progress" / "commits"
    assert len(list(commits_dir.glob("[0-9]*"))) == 1

    result = QUERIES[name](spark, input_dir, out).toArrow()
    assert len(list(commits_dir.glob("[0-9]*"))) == 3
    assert_same_table(
        result, connect_duckdb(input_dir).sql(expected_sql(name)).to_arrow_table()
    )
    for table_name, key_cols in KEYS_BY_TABLE.items():
        if (tmp_path / "out" / table_name).exists():
            keys = rows_of(
                read_stored_table(spark, f"{out}/{table_name}"), *key_cols.split()
            )
            assert len(keys) == len(set(keys)) > 0


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a function that writes a new input file and restarts the job from its checkpoint."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job_class, *rows):
        table_name = job_class.input_table
        pq.write_table(
            make_arrow_table(table_name, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        return job_class(spark, out).catch_up(
            read_parquet_stream(spark, str(landing_dir), INPUT_TABLES[table_name])
        )

    return write_and_run


def test_correction_retracts_close_and_late_bar_does_not_restore_it(deliver):
    def ingest_and_get_changes(*bars):
        return rows_of(
            deliver(MonthlyChange, *bars), "monthly_close", "monthly_change_pct"
        )

    initial_bars = [
        make_bar(1, "A", "2024-12-30", 5.0),
        make_bar(2, "A", "2024-12-31", 10.0),
        make_bar(3, "A", "2025-02-03", 20.0),
    ]
    assert ingest_and_get_changes(*initial_bars) == [(10.0, None), (20.0, 100.0)]
    assert ingest_and_get_changes(make_bar(9, "A", "2024-12-31", float("nan"))) == [
        (5.0, None),
        (20.0, 300.0),
    ]
    assert ingest_and_get_changes(make_bar(8, "A", "2024-12-31", 16.0)) == [
        (5.0, None),
        (20.0, 300.0),
    ]


def test_latest_valid_payload_overwrites_entire_series(spark, deliver, out):
    def ingest_and_get_summary(payload_id, body):
        summary_df = deliver(PayloadIngest, payload(payload_id, "A", body))
        return rows_of(
            summary_df, "accepted", "rejected", "payload_id", "months_stored"
        )

    two_month_body = make_chart_body([("2025-01-31", 1.0), ("2025-02-28", 2.0)])
    assert ingest_and_get_summary(2, two_month_body) == [(1, 0, 2, 2)]
    assert ingest_and_get_summary(9, "made-up junk") == [(1, 1, 2, 2)]
    assert ingest_and_get_summary(5, make_chart_body([("2025-01-31", None)] * 2)) == [
        (2, 1, 5, 0)
    ]
    assert ingest_and_get_summary(3, two_month_body) == [(3, 1, 5, 0)]
    rejected_df = read_stored_table(spark, f"{out}/rejected")
    assert rows_of(rejected_df, "payload_id", "reason") == [(9, "bad_json")]


def test_previous_monthly_close_is_found_across_periods(deliver):
    deliver(
        MonthlyChange,
        make_bar(1, "A", "2022-05-31", 4.0),
        make_bar(2, "A", "2023-06-30", 5.0),
    )
    changes_df = deliver(MonthlyChange, make_bar(3, "A", "2025-01-02", 10.0))
    assert rows_of(changes_df, "monthly_close", "prev_monthly_close") == [
        (4, None),
        (5, 4),
        (10, 5),
    ]
