"""Tests for fetching, downloading and retrying, using fake price services."""

import io
import urllib.error
import urllib.request
from datetime import date

import pandas as pd
import pytest

from barloom.operators.fetch import BOTH, FALLBACK, PRIMARY, SCHEDULES, Fetcher
from barloom.operators.master import union_sheets, unify_master
from barloom.plans import download, retry
from barloom.sources.prices import LiveBars, LiveCharts, RecordedBars, RecordedCharts
from barloom.sources.services import http_get
from barloom.sources.versioned import read_stored_table
from tests.inputs import (
    HEADER,
    RUN_DAY,
    make_bar,
    make_call,
    make_chart_body,
    day,
    payload,
    read_tree,
)
from tests.support import make_call_log, make_df, rows_of, stop_before_commit

FETCH_OPTIONS = {"start": date(2020, 1, 1), "end": date(2025, 10, 31), "connections": 2}
CLOSES = [("2025-01-30", 10.0), ("2025-03-03", 12.0)]

# (primary, fallback) responses per ticker: the bar count for each attempt, or None for a failure.
RESPONSES_BY_TICKER = {
    "FIRST": ([2], []),
    "SHORT": ([1, 2], [2]),
    "SPARE": ([None, 2], [2]),
    "THIRD": ([None, None, 2], [None, 1]),
    "NEVER": ([None, None, None, 2], [None]),
    "^ABSENT": ([], []),
}


def tickers(spark, *symbols):
    return make_df(spark, "ticker_list", [(symbol,) for symbol in symbols])


def make_recorded_sources(spark):
    calls, bars, payloads = [], [], []
    for ticker, (primary, fallback) in RESPONSES_BY_TICKER.items():
        for bar_count in primary:
            calls.append(make_call(len(calls), ticker, None if bar_count else "down"))
            for bar_date, close in CLOSES[: bar_count or 0]:
                bars += [make_bar(len(bars), ticker, bar_date, close, calls[-1][0])] * 2
        for bar_count in fallback:
            payloads.append(
                payload(
                    len(payloads),
                    ticker,
                    bar_count and make_chart_body(CLOSES[:bar_count]),
                )
            )
    primary = RecordedBars(
        make_df(spark, "provider_calls", calls), make_df(spark, "daily_bars", bars)
    )
    return primary, RecordedCharts(make_df(spark, "chart_payloads", payloads))


def make_live_sources(record_call):
    bodies = {bar_count: make_chart_body(CLOSES[:bar_count]) for bar_count in (1, 2)}

    def fake_history(ticker, start, end):
        bar_count = RESPONSES_BY_TICKER[ticker][0][record_call(f"primary {ticker}") - 1]
        if bar_count is None:
            raise ConnectionError("down")
        dates, closes = zip(*CLOSES[:bar_count])
        return pd.DataFrame(
            {"Close": closes}, pd.DatetimeIndex(dates, tz="Asia/Shanghai")
        )

    def fake_http_get(url):
        ticker = url.rpartition("/")[2].partition("?")[0]
        attempt = record_call(f"fallback {ticker}")
        return 200, bodies.get(RESPONSES_BY_TICKER[ticker][1][attempt - 1])

    return LiveBars(fake_history, **FETCH_OPTIONS), LiveCharts(
        "https://charts.invalid", fake_http_get, **FETCH_OPTIONS
    )


def test_live_sources_are_called_only_as_needed_and_match_recorded_sources(
    spark, tmp_path
):
    record_call, get_call_counts = make_call_log(tmp_path / "calls")
    for sources in (make_recorded_sources(spark), make_live_sources(record_call)):
        fetcher = Fetcher(*sources)
        statuses_df = fetcher.fetch(tickers(spark, *RESPONSES_BY_TICKER))
        assert rows_of(
            statuses_df, "ticker", "status", "source", "primary_used", "fallback_used"
        ) == [
            ("FIRST", "ok", "primary", 1, 0),
            ("NEVER", "failed", None, 3, 3),
            ("SHORT", "too_short", "primary", 1, 0),
            ("SPARE", "ok", "fallback", 1, 1),
            ("THIRD", "ok", "primary", 3, 2),
            ("^ABSENT", "failed", None, 3, 3),
        ]
        month_ends_df = fetcher.month_ends(statuses_df).where(
            "ticker IN ('FIRST', 'SPARE')"
        )
        assert rows_of(month_ends_df, "ticker", "date", "close") == [
            ("FIRST", day("2025-01-31"), 10.0),
            ("FIRST", day("2025-02-28"), 10.0),
            ("SPARE", day("2025-01-31"), 10.0),
            ("SPARE", day("2025-03-31"), 12.0),
        ]
    assert get_call_counts().total() == 21
    assert get_call_counts()["fallback %5EABSENT"] == 3


def test_fallback_is_not_called_when_primary_succeeds(spark, tmp_path):
    record_call, get_call_counts = make_call_log(tmp_path / "calls")
    fetcher = Fetcher(*make_live_sources(record_call))
    assert fetcher.month_ends(fetcher.fetch(tickers(spark, "FIRST"))).count() == 2
    assert get_call_counts() == {"primary FIRST": 1}


def test_later_round_continues_from_previous_attempt_counts(spark):
    fetcher = Fetcher(*make_recorded_sources(spark))
    second_round_df = fetcher.fetch(
        fetcher.fetch(tickers(spark, "SHORT", "NEVER")), round_no=2
    )
    assert rows_of(second_round_df, "ticker", "status", "primary_used") == [
        ("NEVER", "ok", 4),
        ("SHORT", "ok", 2),
    ]


def test_fetcher_rejects_schedule_with_missing_source(spark):
    with pytest.raises(ValueError, match="fallback"):
        Fetcher(make_recorded_sources(spark)[0], schedule=SCHEDULES[BOTH])


def test_http_get_returns_error_status_instead_of_raising(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://charts.invalid/A") == (429, "slow down")


def test_daily_download_keeps_tickers_with_colliding_file_stems(spark, out):
    calls = [
        make_call(1, "A.B"),
        make_call(2, "A_B"),
        make_call(3, "SHORT"),
        make_call(4, "DOWN", ""),
        make_call(5, "DOWN"),
    ]
    bars = [
        make_bar(1, "A.B", "2025-01-02", 1.0, 1),
        make_bar(2, "A.B", "2025-01-02", 2.0, 1),
    ]
    bars += [
        make_bar(3, "A_B", "2025-01-03", 3.0, 2),
        make_bar(4, "A_B", "2025-01-02", float("nan"), 2),
    ] * 2
    bars += [
        make_bar(5, "SHORT", "2025-11-14", 1.0, 3),
        make_bar(6, "SHORT", "2025-11-15", 1.0, 3),
    ]
    source = RecordedBars(
        make_df(spark, "provider_calls", calls), make_df(spark, "daily_bars", bars)
    )
    symbols_df = tickers(spark, "A.B", "A_B", "A_B", "SHORT", "DOWN", None)

    with stop_before_commit("failed"):
        download.download_daily(
            symbols_df, source, f"{out}/tree", out, RUN_DAY, country="TSX"
        )
    download.download_daily(
        symbols_df, source, f"{out}/tree", out, RUN_DAY, country="TSX"
    )

    assert read_tree(f"{out}/tree") == {
        "TSX/A_B.csv": f"{HEADER}\n2025-01-03,,,,3.0,,\n2025-01-02,,,,,,\n",
        "TSX/shared_stem/A.B.csv": f"{HEADER}\n2025-01-02,,,,1.0,,\n2025-01-02,,,,2.0,,\n",
    }
    failed_df = read_stored_table(spark, f"{out}/failed")
    assert rows_of(failed_df, "ticker", "status") == [
        ("DOWN", "error"),
        ("SHORT", "too_short"),
    ]
    assert read_tree(f"{out}/ledgers")["failed.txt"].endswith(
        "TSX\n下载失败数量: 2\nDOWN\nSHORT\n"
    )


def test_fetches_only_symbols_whose_first_master_row_is_active(spark, out):
    sheet_schema = "no string, `symbol.adj` string, `currently use` string"
    sheets = {
        "TSX": make_df(
            spark,
            sheet_schema,
            [("1", symbol, "yes") for symbol in ("FIRST", "SPARE", "NEVER")],
        ),
        "Shanghai_Shenzhen": make_df(spark, sheet_schema, [("1", "SPARE", "Yes")]),
    }
    symbols_df = tickers(spark, "FIRST", "SPARE", "NEVER", "first")
    master_df = unify_master(union_sheets(sheets))
    fetcher = Fetcher(*make_recorded_sources(spark))
    download.download_symbols(symbols_df, master_df, fetcher, f"{out}/tree", out)
    assert list(read_tree(f"{out}/tree")) == ["TSX/FIRST.csv"]
    skipped = rows_of(read_stored_table(spark, f"{out}/skipped"), "ticker", "status")
    assert skipped == [("NEVER", "failed"), ("SPARE", "inactive"), ("first", "unknown")]


def test_invalid_payload_is_rejected_without_overwriting_valid_data(spark, out):
    unordered_body = make_chart_body(
        [("2025-01-30", 2.0), ("2025-01-05", 3.0), ("2025-01-31", None)]
    )
    payloads = [
        payload(1, "A", make_chart_body(CLOSES)),
        payload(2, "A", unordered_body),
        payload(3, "A", "{"),
    ]
    download.ingest_payloads(
        make_df(spark, "chart_payloads", payloads), f"{out}/tree", out
    )
    assert read_tree(f"{out}/tree") == {
        "TSX/A.csv": f"{HEADER}\n2025-01-31,3.0,3.0,3.0,3.0,3.0,7\n"
    }
    assert rows_of(read_stored_table(spark, f"{out}/rejected"), "body", "reason") == [
        ("{", "bad_json")
    ]


def ledgers(spark, *files):
    rows = [
        (ledger_id, name, RUN_DAY, text)
        for ledger_id, (name, text) in enumerate(files, start=1)
    ]
    return make_df(spark, "failure_ledgers", rows)


def test_retry_resumes_after_last_committed_round(spark, tmp_path, out):
    record_call, get_call_counts = make_call_log(tmp_path / "calls")
    text = "TSX\n下载失败数量: 3\nFIRST\nNEVER\nFIRST"
    ledgers_df = ledgers(spark, ("failed.txt", text), ("QC_failed.txt", text))

    def run_retry():
        fetcher = Fetcher(*make_live_sources(record_call), schedule=[PRIMARY])
        return retry.retry_failed(ledgers_df, fetcher, f"{out}/tree", out)

    with stop_before_commit("attempts", nth=5):
        run_retry()
    assert rows_of(run_retry().drop("country")) == [
        (1, "FIRST", True, 1, "ok", 2),
        (1, "NEVER", True, 4, "ok", 2),
        (2, "FIRST", True, 1, "ok", 2),
        (2, "NEVER", False, 3, "ConnectionError: down", 0),
    ]
    assert get_call_counts() == {"primary FIRST": 1, "primary NEVER": 4}
    assert sorted(read_tree(f"{out}/tree")) == ["TSX/FIRST.csv", "TSX/NEVER.csv"]
    rewritten_ledgers = read_tree(f"{out}/ledgers")
    assert rewritten_ledgers["1/failed.txt"].endswith("TSX\n下载失败数量: 0\n")
    assert rewritten_ledgers["2/QC_failed.txt"].endswith(
        "TSX\n下载失败数量: 1\nNEVER\n"
    )


def test_retry_with_different_ledgers_starts_a_new_run(spark, out):
    fetcher = Fetcher(*make_recorded_sources(spark), SCHEDULES[FALLBACK])
    for ticker, recovered in (("NEVER", False), ("SPARE", True)):
        ledgers_df = ledgers(spark, ("QC_failed.txt", f"TSX下载失败数量: 1\n{ticker}"))
        outcomes_df = retry.retry_failed(ledgers_df, fetcher, f"{out}/tree", out)
        assert rows_of(outcomes_df, "ticker", "recovered") == [(ticker, recovered)]


def test_append_fail_list_is_idempotent_per_ledger_set(spark, out):
    master_rows = [["", "A", "first"], ["", "A", "second", "", "", "x"]]
    master_df = unify_master(
        make_df(
            spark,
            "symbol_master",
            [(i, "TSX", None, cells) for i, cells in enumerate(master_rows)],
        )
    )
    history_df = make_df(
        spark, "faillist_history", [(None, "TSX", None, None, None)] * 2
    )

    def append_failures(text):
        ledgers_df = ledgers(spark, ("failed.txt", f"TSX下载失败数量: 5\n{text}"))
        return retry.append_fail_list(ledgers_df, master_df, out, RUN_DAY, history_df)

    with stop_before_commit("out", nth=2):
        append_failures("A\nA")
    append_failures("A\nA")
    append_failures("A\nA")
    assert rows_of(
        append_failures("B"), "ticker", "attr1", "attr2", "logged_on", "appended"
    ) == [
        *[(None, None, None, None, False)] * 2,
        *[("A", "first", None, 20251115, True)] * 2,
        ("B", None, None, 20251115, True),
    ]
