"""Tests for parsing JSON responses and failure ledgers. The malformed inputs are synthetic."""

from barloom.sources.payloads import check_payloads, payload_bars
from tests.inputs import make_chart_body, day, payload
from tests.support import make_df, rows_of, settings

TWO_DAY_CLOSES = [("2025-01-30", 1.5), ("2025-01-31", None)]
VALID_BODY = make_chart_body(TWO_DAY_CLOSES)

FALSY_ERROR_VALUES = ('""', "{ }", "[]", "false", "0", "-0.0", "0e3")
TRUTHY_ERROR_VALUES = (
    '"busy"',
    '{"code": 1}',
    '"{}"',
    '"[]"',
    '"false"',
    '"0"',
    '" "',
    "true",
    "0.5",
    "[0]",
)

BODIES_BY_STATUS = {
    "ok": [
        VALID_BODY,
        f" \n{VALID_BODY}\n",
        *(VALID_BODY.replace("null", error, 1) for error in FALSY_ERROR_VALUES),
    ],
    "bad_json": [
        *(
            None,
            "",
            " ",
            "<html>",
            "null",
            "7",
            VALID_BODY[:-1],
            VALID_BODY.replace('"', "'"),
        ),
        *(
            f"[{VALID_BODY}]",
            f"{VALID_BODY} x",
            f"{VALID_BODY}{VALID_BODY}",
            f"{VALID_BODY},{VALID_BODY}",
            f'{VALID_BODY}],"seal":1}}',
        ),
        '{"chart": 5}',
        make_chart_body(TWO_DAY_CLOSES, close=[1, "2"]),
        make_chart_body(TWO_DAY_CLOSES, close=[1, float("nan")]),
        make_chart_body(TWO_DAY_CLOSES, volume=[1, 1.5]),
        make_chart_body(TWO_DAY_CLOSES, timestamp=[1, 2**63]),
    ],
    "api_error": [
        VALID_BODY.replace("null", error, 1) for error in TRUTHY_ERROR_VALUES
    ],
    "no_result": ["{}", '{"chart": null}', '{"chart": {"result": []}}'],
    "missing_data": [
        '{"chart": {"result": [null]}}',
        make_chart_body(TWO_DAY_CLOSES, adjclose=None),
        make_chart_body(TWO_DAY_CLOSES, timestamp=[]),
    ],
    "unequal_lengths": [
        make_chart_body(TWO_DAY_CLOSES, open=None),
        make_chart_body(TWO_DAY_CLOSES, volume=[1, 2, 3]),
    ],
    "too_short": [make_chart_body(TWO_DAY_CLOSES[:1])],
}

TICKERS_BY_LEDGER = {
    "TSX\n下载失败数量: 1\nA.TO\nBEYOND": ["A.TO"],
    "note\r\n TSX \r\n\r\n失败下载数量:2\r\nA is blank.\r\n\tA retry over 3 time.": [
        "A",
        "A",
    ],
    "TSX下载失败数量: 9\nA download failed.\nTSX\n下载失败数量: 01\nB data odd.": [
        "A",
        "B",
    ],
    "TSX\n下载失败数量: "
    + "9" * 400
    + "\nTSX.TO\nA download failed!": ["TSX.TO", "A download failed!"],
    "TSX\nTSX下载失败数量: 1\nA": ["A"],
    "TSX\n下载失败数量: 1?\nA": [],
    "TSX\nA\n下载失败数量: 1\nB": [],
    "TSX 下载失败数量: 1\nA": [],
    "TSX\n下载失败数量: 3": [],
    "": [],
}


def test_payload_status_reports_first_failed_check(spark):
    cases = [
        (status, body, 200)
        for status, bodies in BODIES_BY_STATUS.items()
        for body in bodies
    ]
    cases += [("http_error", VALID_BODY, 404), ("http_error", None, None)]
    rows = [
        payload(i, status, body, http_code)
        for i, (status, body, http_code) in enumerate(cases)
    ]
    checked_df = check_payloads(make_df(spark, "chart_payloads", rows))
    assert rows_of(checked_df.filter("status != ticker"), "body", "status") == []
    assert (
        rows_of(checked_df.dropna(subset="bar_count"), "status", "bar_count")
        == [("ok", 2)] * 9
    )


def test_payload_bars_use_utc_dates_and_preserve_array_position(spark):
    body = make_chart_body(TWO_DAY_CLOSES * 2, timestamp=[None, 86_399, 2**60, -1])
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Shanghai"}):
        checked_df = check_payloads(
            make_df(spark, "chart_payloads", [payload(1, "A", body)])
        )
        bars = rows_of(payload_bars(checked_df, []), "position", "date", "close")
    assert bars == [(1, day("1970-01-01"), None), (3, day("1969-12-31"), None)]
