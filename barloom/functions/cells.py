"""Parse string cells into typed values. Invalid input yields null, with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    nanvl,
    substring_index,
    when,
)

from barloom.schemas import BAR_VALUES, PRICES

RAW_BAR_COLUMNS = ["date", *BAR_VALUES]

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: |\z)"
_COMPACT_DATE_PATTERN = r"\A(?!0000)\d{8}(?: |\z)"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_PLAIN_NUMBER_PATTERN = r"\A *+[+-]?\d++(?:\.\d*+)? *+\z"


def cell_day(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``yyyyMMdd`` date from the text before the first space.

    Any time and UTC offset are ignored: parsing as a timestamp would shift midnight in an Asian
    time zone to the previous day.
    """
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return (
        when(text.rlike(_ISO_DATE_PATTERN), text.substr(1, 10))
        .when(text.rlike(_COMPACT_DATE_PATTERN), iso_text)
        .try_cast("date")
    )


def cell_number(text: Column) -> Column:
    """Parse a finite double from ASCII decimal notation with an optional sign and exponent."""
    return finite_or_null(when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))


def cell_whole_number(text: Column) -> Column:
    """Parse a number and truncate it to a 64-bit integer, returning null on overflow.

    Values without an exponent are cast directly, since a double loses precision above 2^53.
    """
    number = cell_number(text)
    return when(
        text.rlike(_PLAIN_NUMBER_PATTERN),
        substring_index(text, ".", 1).try_cast("bigint"),
    ).when(F.abs(number) < 2.0**63, number.try_cast("bigint"))


def parse_bar_columns(
    get_cell: Callable[[str], Column], columns: Sequence[str] = RAW_BAR_COLUMNS
) -> dict[str, Column]:
    """Return typed bar columns, using ``get_cell`` to look up each raw string column by name."""
    parsers = {"date": cell_day, "volume": cell_whole_number}
    return {name: parsers.get(name, cell_number)(get_cell(name)) for name in columns}


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Spark doesn't inline it into every downstream filter."""
    return explode(array(value))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    # Infinity times zero is NaN. Unlike a CASE, this form lets Spark evaluate `number` once.
    return nanvl(number + number * 0, lit(None).cast("double"))


def nullify_non_finite_prices(bars_df: DataFrame) -> DataFrame:
    """Apply ``finite_or_null`` to each price column present in ``bars_df``."""
    return bars_df.withColumns(
        {name: finite_or_null(col(name)) for name in PRICES if name in bars_df.columns}
    )


def cast_and_filter_numeric(df: DataFrame, column: str) -> DataFrame:
    """Cast ``column`` to double and drop rows where it cannot be parsed as a finite number."""
    return df.withColumn(column, cell_number(col(column).cast("string"))).filter(
        col(column).isNotNull()
    )


def two_decimals(value: Column) -> Column:
    """Format a number to two decimals, rounding half away from zero and never returning ``-0.00``.

    The value is first rounded to six decimals so floating-point error cannot affect tie-breaking.
    """
    return F.round(F.round(value, 6).try_cast("decimal(38,6)"), 2).cast("string")
