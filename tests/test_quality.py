"""Tests for snapshot comparison, data quality reporting and repair."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from barloom.operators import compare
from barloom.operators.validation import price_anomalies
from barloom.plans import checks
from barloom.queries.expected import expected_sql
from barloom.sources.csv_tree import read_trees, scan_csv
from barloom.sources.versioned import VersionedTable, read_stored_table
from tests.inputs import (
    RUN_DAY,
    EdgeCaseTableGenerator,
    make_bar,
    make_csv_text,
    read_tree,
    write_tree,
)
from tests.support import make_arrow_table, make_df, rows_of

CELLS = "country string, ticker string, line_no int, date_text string, open string, close string"

# Each case is (old lines, new line, expected diff kind) for one date; lines are (open, close).
DIFF_CASES = {
    "other spelling": ([("1", "10")], ("1.0", "10.00"), None),
    "just under a cent in doubles": ([("1", "10.00")], ("1", "10.01"), None),
    "just over a cent in doubles": ([("1", "1.00")], ("1", "1.01"), "changed"),
    "only the open differs": ([("1", "10")], ("2", "10"), None),
    "one close is blank": ([("1", "10")], ("1", ""), "null_close"),
    "both closes are blank": ([("1", "")], ("1", "nan"), None),
    "both are blank and the open differs": ([("1", "")], ("2", ""), "null_close"),
    "the date is new": ([], ("1", "10"), "added"),
    "equal to the second old line": ([("1", "10"), ("1", "20")], ("1", "20"), None),
    "merely near the second old line": (
        [("1", "10"), ("1", "20")],
        ("1", "20.001"),
        "changed",
    ),
}


def lines(spark, rows):
    return compare.normalize_lines(
        make_df(spark, f"{CELLS}, high string, low string", rows)
    )


@pytest.fixture
def snapshots(spark):
    new_rows, old_rows = [], []
    for case, (old_lines, new_line, _) in DIFF_CASES.items():
        new_rows += [
            ("TSX", case, 1, "2025-01-31", *new_line),
            ("TSX", case, 2, "2025-10-31", "1", "99"),
        ]
        old_rows += [
            ("TSX", case, line_no, "20250131", *line)
            for line_no, line in enumerate(old_lines)
        ]
        old_rows += [("TSX", case, 9, "2020-01-31", "1", "5")]
    return lines(spark, new_rows), lines(spark, old_rows)


def test_snapshot_diff_classifies_changes(snapshots):
    actual = dict(rows_of(compare.snapshot_diff(*snapshots, RUN_DAY), "ticker", "kind"))
    assert actual == {case: kind for case, (_, _, kind) in DIFF_CASES.items() if kind}


def test_snapshot_diff_respects_tolerance_run_day_and_ticker(snapshots):
    diff_df = compare.snapshot_diff(
        *snapshots, date(2025, 12, 1), 0.001, "just under a cent in doubles"
    )
    assert rows_of(diff_df, "line_no", "kind") == [(1, "changed"), (2, "added")]


def test_identical_snapshots_have_no_changed_rows(spark):
    raw_df = make_df(
        spark, "snapshot_rows", EdgeCaseTableGenerator(seed=3).snapshot_rows()
    )
    snapshot_df = compare.normalize_lines(raw_df)
    assert compare.changed_rows(snapshot_df, snapshot_df, RUN_DAY).isEmpty()


def test_purge_is_opt_in_and_does_not_modify_input(spark, tmp_path, out):
    files = {
        "TSX/FRESH.csv": make_csv_text(
            [("2025-10-31", 2), ("2025-09-30", 1), ("2025-09-30", 1)]
        ),
        "TSX/EARLY.csv": make_csv_text([("2025-09-30", 1)]),
        "TSX/LATE.csv": make_csv_text([("2025-10-31", 1), ("2025-11-03", 1)]),
        "TSX/NOTHING.csv": "",
    }
    scan = scan_csv(read_trees(spark, new=write_tree(tmp_path / "tree", files)))
    checks.check_staleness(scan, out, RUN_DAY)
    assert [path.name for path in Path(out).iterdir()] == ["stale"]
    assert rows_of(read_stored_table(spark, f"{out}/stale"), "ticker") == [
        ("EARLY",),
        ("LATE",),
        ("NOTHING",),
    ]

    assert rows_of(checks.check_staleness(scan, out, RUN_DAY, f"{out}/purged"))[-1] == (
        "TSX",
        4,
        3,
        3,
        3,
    )
    purged_scan = scan_csv(read_trees(spark, new=f"{out}/purged"))
    assert rows_of(checks.check_staleness(purged_scan, out, RUN_DAY))[-1] == (
        "TSX",
        1,
        0,
        3,
        0,
    )
    assert read_tree(tmp_path / "tree") == files
    with pytest.raises(FileExistsError):
        checks.check_staleness(scan, out, RUN_DAY, str(tmp_path / "tree"))


def test_every_distinct_bar_is_stored_as_passed_or_failed(spark, out):
    bars = [
        make_bar(1, "A", "2025-01-02", 10.0, high=9.995),
        make_bar(2, "A", "2025-01-02", 10.0, high=9.0),
    ] * 2
    failed_df = checks.validate_and_store_bars(make_df(spark, "daily_bars", bars), out)
    assert rows_of(failed_df, "bar_id", "reason") == [(2, "outside_range")]
    assert rows_of(VersionedTable(spark, f"{out}/bars").read(["passed"]), "bar_id") == [
        (1,)
    ]


def reference_repair(connection) -> list[tuple]:
    """Compute expected repair results one series and attempt at a time, using SQL for each diff."""

    def fetch_rows(query_name, columns="*"):
        return connection.sql(
            f"SELECT {columns} FROM ({expected_sql(query_name)})"
        ).fetchall()

    attempts = {row[:3]: row[3:] for row in fetch_rows("recorded_attempts")}
    diffs_before = Counter(fetch_rows("snapshot_diff", "country, ticker"))
    attempt_counts = Counter()
    recovered = {}

    def fetch_once(series):
        for source in ("primary", "fallback") * 3:
            attempt_counts[series, source] += 1
            response_id, has_response, bar_count = attempts.get(
                (series[1], source, attempt_counts[series, source]), [None] * 3
            )
            if has_response:
                return (source, response_id) if bar_count >= 2 else None

    previous_recovered_count = None
    while previous_recovered_count != len(recovered):
        previous_recovered_count = len(recovered)
        for series in [*diffs_before] * 3:
            if series not in recovered and (response := fetch_once(series)):
                recovered[series] = response

    repaired_rows = [
        row
        for row in connection.table("snapshot_rows").to_arrow_table().to_pylist()
        if row["snapshot"] != "new" or (row["country"], row["ticker"]) not in recovered
    ]
    for line_no, (source, response_id, *values) in enumerate(
        fetch_rows("reply_month_ends")
    ):
        for country, ticker in (
            key
            for key, response in recovered.items()
            if response == (source, response_id)
        ):
            repaired_rows.append((ticker, country, "new", line_no, *map(str, values)))
    connection.register(
        "snapshot_rows", make_arrow_table("snapshot_rows", repaired_rows)
    )
    diffs_after = Counter(fetch_rows("snapshot_diff", "country, ticker"))
    return sorted(
        (*key, count, recovered.get(key, [None])[0], diffs_after[key])
        for key, count in diffs_before.items()
    )


def test_distinguishes_stock_splits_from_data_errors(spark):
    new_closes = {
        "split": ["5", "5.01", "5", ""],
        "reverse split": ["40", "40", "40", "0"],
        "uneven": ["5", "5", "5", "5.1"],
        "too slight": ["9.6", "9.6", "9.6", "9.6"],
        "too few dates": ["5", "5", "-5", "nan"],
    }
    new_rows, old_rows = [], []
    for case, closes in new_closes.items():
        for i, close in enumerate(closes, start=1):
            date_text = f"2025-01-0{i}"
            new_rows += [
                ("TSX", case, i, date_text, "1", close),
                ("TSX", case, i + 10, date_text, "1", "77"),
            ]
            old_rows += [("TSX", case, i, date_text, "1", "10")]
    splits_df = compare.split_restatements(
        lines(spark, new_rows), lines(spark, old_rows)
    )
    assert rows_of(splits_df, "ticker", "matched_dates", "factor") == [
        ("reverse split", 3, 0.25),
        ("split", 3, pytest.approx((2 + 10 / 5.01 + 2) / 3)),
    ]


def test_price_anomalies_flags_misplaced_decimal_point(spark):
    noisy_closes = [10.0 + i * i % 7 / 10 for i in range(25)]
    closes_by_ticker = {
        "SPIKE": [*noisy_closes[:12], 0.0, None, 1000.0, *noisy_closes[12:]],
        "FLAT": [*[10.0] * 25, 1000.0],
        "YOUNG": [*noisy_closes[:19], 1000.0],
    }
    bars = [
        make_bar(i, ticker, f"2025-01-{i:02d}", close)
        for ticker, closes in closes_by_ticker.items()
        for i, close in enumerate(closes, start=1)
    ]
    anomalies_df = price_anomalies(make_df(spark, "daily_bars", bars))
    directions_df = anomalies_df.selectExpr("ticker", "day(date)", "score > 0")
    assert rows_of(directions_df) == [("SPIKE", 15, True), ("SPIKE", 16, False)]
