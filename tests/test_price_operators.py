"""Tests of resampling, monthly changes and statistics against manual or brute-force results."""

import math
import random
from datetime import date
from itertools import groupby

import pytest
from pyspark.sql.functions import lit, unix_seconds

from barloom.operators import market_stats, monthly, resample
from barloom.operators.revisions import revision_history
from barloom.sources.tables import load_table
from tests.inputs import EdgeCaseTableGenerator, make_bar, day
from tests.support import make_df, rows_of


@pytest.fixture
def gappy(spark):
    """Return bars with a null month-end close, a missing month and an incomplete final month."""
    closes = [
        ("2024-01-30", 10.0),
        ("2024-01-31", None),
        ("2024-02-27", 12.0),
        ("2024-04-10", 15.0),
    ]
    return make_df(
        spark,
        "daily_bars",
        [make_bar(bar_id, "A", *close) for bar_id, close in enumerate(closes)],
    )


def collect_closes(bars_df):
    return [
        (f"{bar_date:%m-%d}", close)
        for bar_date, close in rows_of(bars_df, "date", "close")
    ]


def test_month_end_resamplers_handle_nulls_and_gaps_differently(gappy):
    as_of_df = resample.month_end_asof(gappy, "bar_id")
    assert collect_closes(as_of_df) == [("01-31", None), ("02-29", 12), ("03-31", 12)]
    last_valid_df = resample.month_end_last_valid(gappy)
    assert collect_closes(last_valid_df) == [
        ("01-31", 10),
        ("02-29", 12),
        ("04-30", 15),
    ]
    last_trading_days_df = resample.last_trading_day_rows(gappy)
    assert collect_closes(last_trading_days_df) == [
        ("01-31", None),
        ("02-27", 12),
        ("04-10", 15),
    ]


def test_monthly_change_spans_gaps_and_depends_only_on_month_end_rows(gappy):
    changes = rows_of(monthly.monthly_change(gappy))
    assert [row[-1] for row in changes] == [None, 20.0, 25.0]
    assert (
        rows_of(monthly.monthly_change(resample.month_end_last_valid(gappy))) == changes
    )


@pytest.mark.parametrize(
    "month", [date(2023, 12, 1), date(2024, 7, 19), date(2025, 10, 1)]
)
def test_change_in_month_matches_filtered_monthly_change_view(spark, month):
    prices_df = make_df(
        spark, "stock_data", EdgeCaseTableGenerator(seed=2).stock_data()
    )
    expected = rows_of(
        monthly.slice_series(monthly.monthly_change(prices_df), month=month)
    )
    assert expected and rows_of(monthly.change_in_month(prices_df, month)) == expected


def test_month_end_close_stays_null_when_view_uses_earlier_close(gappy):
    joined_df = monthly.month_end_close_with_change(gappy, 2024, ticker="A")
    assert rows_of(joined_df)[:2] == [
        ("A", day("2024-01-31"), None, None),
        ("A", day("2024-02-27"), 12, 20),
    ]
    assert rows_of(monthly.month_end_close_with_change(gappy, 2024, ticker="a")) == []


@pytest.mark.parametrize("hot_rows", [1, 7, 100, 10_000])
def test_revision_history_is_independent_of_chunk_size(spark, hot_rows):
    rng = random.Random(hot_rows)
    closes = (1.0, 1.0, 1.0, 1.0, 2.0, None, math.nan)
    bars = [
        make_bar(bar_id, rng.choice("AAAAB"), "2025-01-02", rng.choice(closes))
        for bar_id in range(-50, 150)
    ]
    expected = []
    for ticker in "AB":
        ticker_bars = [row for row in bars if row["ticker"] == ticker]
        grouped = groupby(
            ticker_bars, lambda row: None if row["close"] is math.nan else row["close"]
        )
        runs = [
            (close, [row["fetched_at"].timestamp() for row in run])
            for close, run in grouped
        ]
        end_times = [fetch_times[0] for _, fetch_times in runs[1:]] + [None]
        for revision, ((close, fetch_times), end_time) in enumerate(
            zip(runs, end_times), start=1
        ):
            expected.append(
                (ticker, revision, close, len(fetch_times), fetch_times[0], end_time)
            )

    history_df = revision_history(
        make_df(spark, "daily_bars", bars[::-1] + bars[::3]), hot_rows
    )
    epoch_seconds_df = history_df.withColumns(
        {name: unix_seconds(name) for name in ("valid_from", "valid_to")}
    )
    assert rows_of(epoch_seconds_df.drop("date")) == expected


def test_approx_ticker_counts_are_within_five_percent(spark):
    high_cardinality_df = spark.range(60_000).selectExpr(
        "string(id % 25000) AS ticker",
        "date_add(DATE '2024-12-01', int(id % 77)) AS date",
        "1 AS close",
    )
    edge_cases_df = make_df(
        spark, "stock_data", EdgeCaseTableGenerator(seed=2).stock_data()
    )
    prices_df = edge_cases_df.unionByName(
        high_cardinality_df.withColumn("country", lit("Big")), allowMissingColumns=True
    )
    tickers_by_group = {}
    for country, bar_date, ticker in rows_of(
        prices_df.dropna(subset="close"), "country", "date", "ticker"
    ):
        for period in (f"{bar_date:%Y-%m}", f"{bar_date:%Y}", "all"):
            tickers_by_group.setdefault((country, period), []).append(ticker)

    estimates = market_stats.approx_ticker_coverage(prices_df).collect()
    assert {row[:2] for row in estimates} == tickers_by_group.keys()
    for row in estimates:
        assert row.bars == len(tickers_by_group[row[:2]])
        assert row.tickers == pytest.approx(
            len(set(tickers_by_group[row[:2]])), rel=0.05, abs=2
        )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    edge_cases_df = make_df(
        spark, "stock_data", EdgeCaseTableGenerator(seed=2).stock_data()
    )
    prices_df = load_table(spark, data_dir, "stock_data").join(
        edge_cases_df, "ticker", "anti"
    )
    changes_df = monthly.monthly_change(prices_df.unionByName(edge_cases_df))
    changes_by_group = {}
    for row in changes_df.dropna().collect():
        changes_by_group.setdefault(
            (row.country, row.month_start_date.year), []
        ).append(row[monthly.PCT])

    estimates = market_stats.approx_change_quantiles(changes_df).collect()
    assert {row[:2] for row in estimates} == changes_by_group.keys()
    for row in estimates:
        sorted_changes = sorted(changes_by_group[row[:2]])
        assert row.n == len(sorted_changes)
        for name, q in market_stats.QUANTILES.items():
            min_rank = math.floor((q - 0.005) * row.n)
            max_rank = math.ceil((q + 0.005) * row.n)
            assert (
                sorted_changes[max(min_rank, 1) - 1]
                <= row[name]
                <= sorted_changes[min(max_rank, row.n) - 1]
            )
