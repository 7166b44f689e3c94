"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from barloom.queries.catalog import QUERIES
from barloom.sources import csv_tree
from tests.support import get_query_plan


@pytest.mark.parametrize(
    "name", ["month_end_asof", "closed_period_bars", "price_anomaly_scores"]
)
def test_keys_are_deduplicated_map_side_before_first_shuffle(
    spark, small_data_dir, name
):
    map_side_plan = get_query_plan(QUERIES[name](spark, small_data_dir)).rpartition(
        " Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit .* 1, Partial", map_side_plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("latest_n_months", "EqualTo(ticker,00990001.SZ)"),
        ("top_movers", "LessThanOrEqual(date,2025-10-31)"),
        ("closed_period_bars", "LessThanOrEqual(date,2025-10-31)"),
        ("slice_series", "GreaterThanOrEqual(date,2024-01-01)"),
        ("ticker_freshness", "EqualTo(snapshot,new)"),
        ("coverage_gaps", "StringStartsWith(path,new_csv/)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_data_dir, name, pushed):
    assert pushed in get_query_plan(QUERIES[name](spark, small_data_dir), "formatted")


@pytest.mark.parametrize(
    "name", ["top_movers", "price_anomaly_scores", "split_restatements"]
)
def test_unused_columns_are_pruned(spark, small_data_dir, name):
    read_schemas = re.findall(
        r"ReadSchema: .*",
        get_query_plan(QUERIES[name](spark, small_data_dir), "formatted"),
    )
    assert read_schemas and not any(
        "volume" in schema or "high" in schema for schema in read_schemas
    )


def test_each_json_body_is_parsed_once(spark, small_data_dir):
    assert (
        get_query_plan(QUERIES["source_reconciliation"](spark, small_data_dir)).count(
            "from_json"
        )
        == 1
    )


def test_only_large_csv_files_are_shuffled(spark, small_data_dir):
    _, shuffle_input_plan = get_query_plan(
        QUERIES["csv_tree_scan"](spark, small_data_dir)
    ).split("Exchange")
    assert (
        shuffle_input_plan.count("FileScan") == 1
        and f"> {csv_tree.LONG_FILE_BYTES}" in shuffle_input_plan
    )


@pytest.mark.parametrize("name", ["changed_rows", "snapshot_diff", "qc_summary"])
def test_comparisons_do_not_reparse_cells(spark, small_data_dir, name):
    assert not re.search(
        "date_text|RLIKE", get_query_plan(QUERIES[name](spark, small_data_dir))
    )
