"""Handwritten test cases for backfills, split adjustment, table audits and duplicate histories."""

from datetime import date
from barloom.plans.mending import backfill_bars
from barloom.sources.versioned import read_stored_table
from tests.inputs import make_bar, make_chart_body, payload
from tests.support import make_df, rows_of


def bars(spark, closes_by_ticker):
    """Build daily bars starting on 2025-01-01, skipping days whose close is an ellipsis."""
    records = [
        (ticker, f"2025-01-0{day}", close)
        for ticker, close_prices in closes_by_ticker.items()
        for day, close in enumerate(close_prices, 1)
        if close is not ...
    ]
    return make_df(
        spark,
        "daily_bars",
        [make_bar(bar_id, *record) for bar_id, record in enumerate(records)],
    )


def closes(df, *extra_columns):
    return [
        row[1:]
        for row in rows_of(df.filter("ticker = 'A'"), "date", "close", *extra_columns)
    ]


def test_backfill_stores_merged_history_and_unfilled_gaps(spark, out):
    primary_df = bars(spark, {"A": [1.0, ..., -3.0, None, 5.0], "B": [1.0] * 5})
    fallback_closes = [("2025-01-01", 9.0), ("2025-01-02", 2.0), ("2025-01-03", 3.0)]
    null_fields = dict.fromkeys(["open", "high", "low"], [None] * 3)
    payloads_df = make_df(
        spark,
        "chart_payloads",
        [payload(1, "A", make_chart_body(fallback_closes, **null_fields))],
    )
    assert backfill_bars(primary_df, payloads_df, out).count() == 3
    history = closes(read_stored_table(spark, f"{out}/history"), "source")
    assert history == [(1, "primary"), (2, "fallback"), (3, "fallback"), (5, "primary")]
    assert rows_of(read_stored_table(spark, f"{out}/unfilled"), "reason") == [
        ("missing_close",)
    ]
