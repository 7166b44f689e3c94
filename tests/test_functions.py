"""Tests for column expressions. The malformed cells and model responses are synthetic."""

import math
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barloom.functions import cells, names, periods
from barloom.functions.vectors import is_valid_embedding
from tests.support import make_df


def apply_column_function(spark, column_fn, values, input_type="string"):
    df = make_df(spark, f"at int, value {input_type}", enumerate(values)).orderBy("at")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_function_results(spark, column_fn, cases, input_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, column_fn, cases, input_type)))
        == cases
    )


def test_cell_day_ignores_time_and_offset_and_rejects_other_formats(spark):
    leap_day = date(2024, 2, 29)
    valid = ["2024-02-29", "20240229", "2024-02-29 00:00:00+08:00", "20240229 anything"]
    invalid = ["2023-02-29", "2024-0229", "2024-2-29", "2024-02-29T00", " 2024-02-29"]
    invalid += ["2024-02-29\n", "0000-01-01", "２０２４０２２９", "", None]
    assert_function_results(
        spark, cells.cell_day, dict.fromkeys(valid, leap_day) | dict.fromkeys(invalid)
    )


def test_cell_number_parses_only_finite_ascii_decimals(spark):
    valid = {
        "10": 10.0,
        " 10.00 ": 10.0,
        "+1e1": 10.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1E-2": -0.01,
    }
    invalid = [
        "",
        "nan",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,5",
        "\t1",
        "1\n",
        "٣",
        ".",
        None,
    ]
    assert_function_results(spark, cells.cell_number, valid | dict.fromkeys(invalid))


def test_cell_whole_number_truncates_and_preserves_64_bit_precision(spark):
    cases = {
        " +12.9 ": 12,
        "-12.9": -12,
        ".9": 0,
        "1.5e3": 1500,
        str(2**63 - 1): 2**63 - 1,
    }
    assert_function_results(
        spark, cells.cell_whole_number, cases | dict.fromkeys([str(2**63), "1e19", "x"])
    )


def test_two_decimals_rounds_half_away_from_zero(spark):
    cases = {
        1.005: "1.01",
        -3.4949999999: "-3.50",
        -0.004: "0.00",
        12345678.0: "12345678.00",
    }
    assert_function_results(spark, cells.two_decimals, cases, "double")


def test_utc_day_floors_and_returns_null_when_out_of_range(spark):
    cases = {0: date(1970, 1, 1), -1: date(1969, 12, 31), 253402300799: date.max}
    assert_function_results(
        spark,
        periods.utc_day,
        cases | dict.fromkeys([253402300800, -(2**63), None]),
        "bigint",
    )


def test_report_month_is_the_month_before_the_run_date():
    assert periods.previous_month_end(date(2024, 3, 31)) == date(2024, 2, 29)
    assert periods.report_month(date(2025, 1, 1)) == "2024.12"


def test_percent_encoding(spark):
    cases = {
        "A-B_c.TO": "A-B_c.TO",
        "^Q X": "%5EQ%20X",
        "*+~/": "%2A%2B%7E%2F",
        "股": "%E8%82%A1",
    }
    assert_function_results(spark, names.percent_encode, cases)


NAME_PARTS = st.sampled_from(
    ["%", "2F", "25", "00", "2E", "-", "+", "/", ".", "\0", "A" * 59, "📈" * 30]
)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.lists(NAME_PARTS, max_size=8).map("".join), min_size=40, max_size=40)
)
def test_escaped_file_names_form_valid_path_segments_and_round_trip(spark, raw_names):
    escaped = apply_column_function(spark, names.escape_file_name, raw_names)
    for segment in (segment for name in escaped for segment in name.split("/")):
        assert segment not in ("", ".", "..") and "\0" not in segment
        assert len(segment.encode()) <= 251
    assert apply_column_function(spark, names.unescape_file_name, escaped) == raw_names


def test_valid_embeddings_are_finite_nonzero_and_of_expected_dimension(spark):
    vectors = [
        [0, -1e-30],
        [0, 0],
        [1],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [],
        None,
    ]
    actual = apply_column_function(
        spark, lambda vector: is_valid_embedding(vector, 2), vectors, "array<float>"
    )
    assert actual == [True] + [False] * 7
