"""Parse the chart service's JSON responses: parallel arrays of epoch seconds, prices and volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode_outer,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from barloom.functions.cells import evaluate_once, nullify_non_finite_prices
from barloom.functions.periods import utc_day
from barloom.schemas import BAR_VALUES, OHLC

BODY_SCHEMA = """struct<chart: struct<
    error: string,
    result: array<struct<
        timestamp: array<bigint>,
        indicators: struct<
            quote: array<struct<
                open: array<double>, high: array<double>, low: array<double>,
                close: array<double>, volume: array<bigint>>>,
            adjclose: array<struct<adjclose: array<double>>>>>>>>"""

OK = "ok"

_EMPTY_JSON = r"\A(?:false|-?0(?:\.0+)?(?:[eE][-+]?\d+)?|\{\s*\}|\[\s*\])\z"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each (``http_status``, ``body``) once and add ``status``, ``bar_count`` and ``bars``.

    ``status`` is the first failed validation check: ``http_error``, ``bad_json``, ``api_error``,
    ``no_result``, ``missing_data``, ``unequal_lengths`` or ``too_short``. Otherwise it is ``ok``,
    and ``bars`` holds the first result's arrays zipped together. ``chart.error`` can have any type;
    null, false, zero and an empty string, array or object are not treated as errors.
    """
    envelope = col("envelope")
    body = get(envelope["bodies"], 0)
    is_well_formed = (
        envelope["corrupt"].isNull()
        & (envelope["seal"] == _envelope_sentinel())
        & (size(envelope["bodies"]) == 1)
        & body.isNotNull()
    )
    chart = body["chart"]
    arrays = _extract_bar_arrays(get(chart["result"], 0))
    sizes = {name: _array_size_or_zero(array) for name, array in arrays.items()}
    status = (
        when(~col("http_status").eqNullSafe(200), "http_error")
        .when(~coalesce(is_well_formed, lit(False)), "bad_json")
        .when(_reports_error(chart["error"]), "api_error")
        .when(_array_size_or_zero(chart["result"]) == 0, "no_result")
        .when(
            least(sizes["timestamp"], sizes["close"], sizes["adj_close"]) == 0,
            "missing_data",
        )
        .when(least(*sizes.values()) != greatest(*sizes.values()), "unequal_lengths")
        .when(sizes["timestamp"] == 1, "too_short")
        .otherwise(OK)
    )
    is_valid = col("status") == OK
    zipped = arrays_zip(*(array.alias(name) for name, array in arrays.items()))
    parsed = payloads.withColumn("envelope", evaluate_once(_parse_body()))
    return parsed.withColumn("status", status).select(
        *payloads.columns,
        "status",
        when(is_valid, sizes["timestamp"]).cast("long").alias("bar_count"),
        when(is_valid, zipped).alias("bars"),
    )


def payload_bars(checked_payloads: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode valid payloads to one row per dated bar, with ``position`` and ``keep`` columns."""
    exploded = checked_payloads.select(
        *keep, posexplode_outer("bars").alias("position", "bar")
    )
    bars = exploded.select(
        *keep,
        "position",
        utc_day(col("bar.timestamp")).alias("date"),
        *(col("bar")[name].alias(name) for name in BAR_VALUES),
    )
    return nullify_non_finite_prices(bars.filter(col("date").isNotNull()))


def rejected_payloads(checked_payloads: DataFrame) -> DataFrame:
    """Return the raw payloads that failed validation, with the failed check as ``reason``."""
    rejected = checked_payloads.filter(col("status") != OK)
    return rejected.drop("bar_count", "bars").withColumnRenamed("status", "reason")


def _reports_error(error: Column) -> Column:
    """Check whether ``chart.error`` indicates an error.

    ``from_json`` returns any value as a string, so ambiguous values need a JSON type lookup.
    """
    value = try_variant_get(try_parse_json("body"), "$.chart.error", "variant")
    is_string = schema_of_variant(value) == "STRING"
    return when(error.rlike(_EMPTY_JSON), is_string).otherwise(error != "")


def _envelope_sentinel() -> Column:
    return octet_length("body")


def _parse_body() -> Column:
    """Parse the body wrapped in a JSON envelope that ends with a sentinel field (``seal``).

    ``from_json`` stops after the first value, so it would accept a body with trailing content.
    Inside the envelope, such a body causes a syntax error, an extra element or a missing sentinel.
    """
    envelope = concat(
        lit('{"bodies":['),
        "body",
        lit('],"seal":'),
        _envelope_sentinel().cast("string"),
        lit("}"),
    )
    schema = f"bodies array<{BODY_SCHEMA}>, seal int, corrupt string"
    return from_json(envelope, schema, _STRICT_JSON)


def _extract_bar_arrays(result: Column) -> dict[str, Column]:
    quote = get(result["indicators"]["quote"], 0)
    return {
        "timestamp": result["timestamp"],
        **{name: quote[name] for name in OHLC},
        "adj_close": get(result["indicators"]["adjclose"], 0)["adjclose"],
        "volume": quote["volume"],
    }


def _array_size_or_zero(array: Column) -> Column:
    return coalesce(array_size(array), lit(0))
