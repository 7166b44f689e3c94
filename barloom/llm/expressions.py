"""Column expressions over the words, lines and spans of one text."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    ceil,
    coalesce,
    concat_ws,
    flatten,
    from_json,
    get,
    ifnull,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

# Words are delimited by ASCII whitespace, to match ``bytes.split`` in Python tasks exactly.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return get(transform(F.array(value), lambda bound: body(bound)), 0)


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal. Unlike ``lit``, this sends any size of value in one JVM call."""
    return from_json(lit(json.dumps(value)), schema)


def indices(count: Column) -> Column:
    """Return an array from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def get_array_elements(array: Column, start: Column, count: int) -> list[Column]:
    """Return ``count`` elements from index ``start``, with null for out-of-bounds indices.

    Avoids ``slice``, which copies the whole array on each call inside a lambda, making the cost
    quadratic in the text length.
    """
    return [get(array, start + offset if offset else start) for offset in range(count)]


def total(numbers: Column, data_type: str = "long") -> Column:
    """Sum an array as the SQL type ``data_type``."""
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a stride-doubling scan; appending one by one would be quadratic."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + ifnull(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        n_steps = ceil(log2(size(values) + 1)).cast("int")
        strides = transform(indices(n_steps), lambda step: F.pow(2, step).cast("int"))
        return aggregate(strides, values, add_shifted)

    return let(numbers, scan)


def remove_ranges(items: Column, ranges: Column) -> Column:
    """Remove the elements covered by ``ranges``, structs of ``start`` and exclusive ``end``."""
    removed_indices = flatten(
        transform(ranges, lambda span: sequence(span["start"], span["end"] - 1))
    )

    def select_remaining(array: Column) -> Column:
        remaining_indices = array_except(indices(size(array)), removed_indices)
        return transform(sort_array(remaining_indices), lambda i: get(array, i))

    return let(items, select_remaining)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
