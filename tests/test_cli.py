"""End-to-end CLI tests for the monthly workflow, using stub price and chat services."""

import shlex
import sys
from types import SimpleNamespace

import pandas as pd
import pytest

from barloom.cli import main
from barloom.sources.tables import table_path
from tests.inputs import make_csv_text, read_tree, write_tree
from tests.support import make_df, rows_of

RUN_DAY_ARGS = "--run-day 2025-11-15"
SOURCE_ARGS = f"--history services:history --pause 0 --connections 2 {RUN_DAY_ARGS}"
TICKERS = "--tickers @/tickers.csv --ticker-column Symbol --market TSX"
MASTER_ARGS = "--master sheets:@/sheets"
TREE_ARGS = "--old @/old --new @/new"
GAINERS_SQL = "SELECT ticker, monthly_change_pct FROM stock_monthly_change WHERE monthly_change_pct > 0"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command and returns its result as a DataFrame.

    ``@`` in the command expands to a temporary directory populated with input files.
    """

    def fake_history(ticker, start, end):
        if ticker == "DOWN":
            raise ConnectionError("down")
        return pd.DataFrame(
            {"Date": ["2025-09-30", "2025-10-31"], "Close": [10.0, 12.0]}
        )

    def chat(prompt):
        return GAINERS_SQL

    monkeypatch.setitem(
        sys.modules, "services", SimpleNamespace(history=fake_history, chat=chat)
    )
    sheet_header = "No,Symbol,Name,currently use\n"
    files = {
        "tickers.csv": "Symbol\n007\nDOWN\n",
        "sheets/TSX.csv": f'{sheet_header}1,007,"Bond, Ltd",yes\n2,DOWN,Down Inc,yes\n3,B.TO,Bee,yes\n',
        "sheets/Snp500_Ru1000.csv": sheet_header,
        "sheets/Shanghai_Shenzhen.csv": sheet_header,
        "old/TSX/007.csv": make_csv_text([("2025-08-31", 10), ("2025-09-30", 11)]),
    }
    write_tree(tmp_path, files)

    def run_command(command):
        result_path = tmp_path / f"result-{len(list(tmp_path.glob('result-*')))}"
        main(
            [
                *shlex.split(command.replace("@", str(tmp_path))),
                "--save",
                str(result_path),
            ]
        )
        return spark.read.parquet(str(result_path))

    return run_command


def test_download_fetch_retry_and_fail_list_commands(run, tmp_path):
    report_df = run(f"download {TICKERS} {SOURCE_ARGS} --new @/new --output @/download")
    assert rows_of(report_df, "ticker", "status") == [
        ("007", "saved"),
        ("DOWN", "error"),
    ]

    run(
        f"fetch B.TO NOBODY {MASTER_ARGS} {SOURCE_ARGS} --mode primary --new @/new --output @/fetch"
    )
    assert sorted(read_tree(tmp_path / "new")) == ["TSX/007.csv", "TSX/B.TO.csv"]

    ledger_args = "--ledgers @/download/ledgers"
    progress_df = run(
        f"retry {ledger_args} {SOURCE_ARGS} --mode primary --new @/new --output @/retry"
    )
    assert rows_of(progress_df)[-1] == ("TSX", 5, 1, 1, 0, 1)
    fail_list_df = run(
        f"fail-list {ledger_args} {MASTER_ARGS} {RUN_DAY_ARGS} --output @/history"
    )
    assert rows_of(fail_list_df, "ticker", "attr1", "logged_on") == [
        ("DOWN", "Down Inc", 20251115)
    ]


def test_quality_check_load_and_query_commands(run, tmp_path):
    write_tree(
        tmp_path / "new",
        {"TSX/007.csv": make_csv_text([("2025-09-30", 8), ("2025-10-31", 12)])},
    )
    assert rows_of(run(f"read {TREE_ARGS} --manifest"), "tree", "good_rows") == [
        ("csv", 2),
        ("new_csv", 2),
    ]
    assert rows_of(
        run(f"diff {TREE_ARGS} {RUN_DAY_ARGS} --ticker 007"), "old_close", "new_close"
    ) == [(11, 8)]
    assert rows_of(run(f"compare {TREE_ARGS} {RUN_DAY_ARGS} --output @/qc"), "flagged")[
        -1
    ] == (1,)
    assert rows_of(run("show @/qc/series"), "ticker", "verdict") == [("007", "flagged")]
    repaired_df = run(
        f"repair {TREE_ARGS} --repaired @/fixed {SOURCE_ARGS} --mode primary --output @/qc"
    )
    assert rows_of(repaired_df) == [("TSX", "007", 1, "primary", 1)]
    coverage_df = run(
        f"coverage --new @/fixed {MASTER_ARGS} {RUN_DAY_ARGS} --output @/qc"
    )
    assert rows_of(coverage_df)[-1] == ("2025.10", "TSX", 3, 220, 1, 1)
    assert rows_of(run(f"stale --new @/old {RUN_DAY_ARGS} --output @/qc"), "stale")[
        -1
    ] == (1,)

    assert rows_of(run(f"load {TREE_ARGS} --prices @/prices --output @/load")) == [
        (2, 4)
    ]
    assert run("view --prices @/prices --database from_command_line").count() == 3
    max_close_df = run(
        "sql 'SELECT max(close) AS top FROM stock_data' --prices @/prices"
    )
    assert rows_of(max_close_df) == [(12,)]
    run("index --index @/index")
    answer_df = run(
        "ask 'Who rose?' --prices @/prices --index @/index --chat services:chat --output @/ask"
    )
    assert (
        rows_of(answer_df)
        == rows_of(run("answer-rows 1 --output @/ask"))
        == [("007", 50.0)]
    )
    assert run("repartition day --prices @/prices").count() == 3
    audit_df = run(f"audit {TREE_ARGS} --prices @/prices --output @/audit")
    assert rows_of(audit_df, "file_rows", "superseded", "verdict") == [(4, 1, "ok")]


def test_dotted_ticker_remains_single_series_across_download_retry_and_load(
    run, tmp_path
):
    old_csv = make_csv_text([("2025-08-31", 9), ("2025-09-30", 99)])
    write_tree(tmp_path, {"tickers.csv": "Symbol\nB.TO\n", "old/TSX/B_TO.csv": old_csv})
    run(f"download {TICKERS} {SOURCE_ARGS} --new @/new --output @/download")
    run(f"compare {TREE_ARGS} {RUN_DAY_ARGS} --output @/qc")
    names_args = "--names-from sheets:@/sheets"
    run(
        f"retry --ledgers @/qc/ledgers {names_args} {SOURCE_ARGS} --mode primary --new @/new --output @/re"
    )
    assert sorted(read_tree(tmp_path / "new")) == ["TSX/B.TO.csv", "TSX/B_TO.csv"]
    run(f"load {TREE_ARGS} {names_args} --prices @/prices --output @/load")
    loaded_df = run("show @/prices").where("ticker != '007'")
    assert rows_of(loaded_df, "ticker", "close") == [("B.TO", n) for n in (9, 10, 12)]


def test_files_are_diffed_and_copied_byte_for_byte(run, tmp_path, capsys):
    # The last line is deliberately malformed.
    malformed_csv = "Close,Date,名称\r\n5.00,20250930,甲\r\n6,20251031,甲\r\n7,".encode(
        "gbk"
    )
    write_tree(tmp_path / "new", {"TSX/_ODD.csv": malformed_csv, "TSX/007.csv": "junk"})
    diff_df = run(f"diff-files @/new/TSX/_ODD.csv @/old/TSX/007.csv {RUN_DAY_ARGS}")
    assert rows_of(diff_df, "kind", "new_close", "old_close") == [("changed", 5, 11)]
    assert run(
        f"diff-files @/old/TSX/007.csv @/old/TSX/007.csv {RUN_DAY_ARGS}"
    ).isEmpty()
    assert run(f"diff-files @/old/TSX/007.csv @/absent.csv {RUN_DAY_ARGS}").count() == 2
    assert "absent.csv" in capsys.readouterr().err

    run(
        f"repair {TREE_ARGS} --repaired @/fixed {SOURCE_ARGS} --mode primary --output @/qc"
    )
    decisions_df = run(
        f"promote {TREE_ARGS} --baseline @/next {RUN_DAY_ARGS} --output @/qc"
    )
    assert rows_of(decisions_df, "ticker", "decision") == [
        ("007", "stale"),
        ("_ODD", "promoted"),
    ]
    assert rows_of(run("show @/qc/held_back"), "ticker") == [("007",)]
    for target_dir, source_dir in (("fixed", "new"), ("next", "old")):
        copied_files = {
            file.name: file.read_bytes()
            for file in (tmp_path / target_dir).rglob("*.*")
        }
        original_csv = (tmp_path / source_dir / "TSX/007.csv").read_bytes()
        assert copied_files == {"_ODD.csv": malformed_csv, "007.csv": original_csv}


def test_monthly_command_processes_consecutive_months(spark, run, tmp_path):
    questions_df = make_df(
        spark, "question_id bigint, question string", [(1, "Who rose?")]
    )
    questions_df.write.parquet(f"{tmp_path}/q")
    november_command = (
        f"monthly {TICKERS} {SOURCE_ARGS} {TREE_ARGS} {MASTER_ARGS} --prices @/prices --database monthly_cycle "
        "--questions @/q --chat services:chat --output @/run"
    )
    assert [item_count for *_, item_count in rows_of(run(november_command))] == [
        1,
        0,
        1,
        1,
        3,
        13,
        1,
    ]
    december_df = run(november_command.replace("2025-11-15", "2025-12-15"))
    assert [item_count for *_, item_count in rows_of(december_df)] == [
        1,
        3,
        1,
        0,
        3,
        13,
        1,
    ]
    report_months = rows_of(run("show @/run/compare/summary"), "report_month")
    assert set(report_months) == {("2025.10",), ("2025.11",)}


def test_named_queries_and_streams(run, small_data_dir, tmp_path, capsys):
    main(["list"])
    assert "top_movers" in capsys.readouterr().out
    top_movers_df = run(
        f"query top_movers --data {small_data_dir} --set n=2 --set month=2025-09-01"
    )
    assert rows_of(top_movers_df.selectExpr("rank", "month(month_start_date)")) == [
        (1, 9),
        (2, 9),
    ]

    payloads_path = table_path(small_data_dir, "chart_payloads")
    ingested_df = run(
        f"ingest --payloads {payloads_path} --new @/new --output @/ingest"
    )
    ingested_df.sparkSession.read.parquet(payloads_path).write.parquet(
        f"{tmp_path}/landing"
    )
    streamed_df = run("stream payload-ingest --input @/landing --output @/stream")
    assert (
        sum(months for (months,) in rows_of(streamed_df, "months_stored"))
        == ingested_df.count()
        > 0
    )


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("query top_movers --data @ --set size=3", "this query takes"),
        (f"fetch A {MASTER_ARGS} --new @/new --output @/out", "needs a primary source"),
        ("index --index @/index --embedder services:missing", "missing"),
        ("show @/nowhere", "no table at"),
        (
            "load --old @/typo --new @/typo --prices @/prices --output @/out",
            "no CSV tree at",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, message):
    with pytest.raises(SystemExit):
        run(line)
    assert message in capsys.readouterr().err
