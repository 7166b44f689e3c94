"""Helpers for calling external services from the executors."""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A response can hold decades of bars, so keep batches small to limit memory use.
_REPLIES_PER_BATCH = 128
_HEADERS = {"Accept": "application/json", "User-Agent": "barloom"}


def call_per_row(
    df: DataFrame,
    input_column: str,
    func: Callable[[str], Mapping],
    schema: str,
    pause: float = 0.0,
) -> DataFrame:
    """Call ``func`` on each ``input_column`` value and append the result columns in ``schema``.

    Calls run sequentially within each partition, sleeping ``pause`` seconds after each. Materialize
    the result before using it, or every action on it will call the service again.
    """
    response_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(response_schema)

    def call_throttled(value: str) -> Mapping:
        response = func(value)
        if pause:
            time.sleep(pause)
        return response

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _REPLIES_PER_BATCH):
                chunk = batch.slice(start, _REPLIES_PER_BATCH)
                responses = [
                    call_throttled(value) for value in chunk[input_column].to_pylist()
                ]
                columns = pa.RecordBatch.from_pylist(responses, arrow_schema).columns
                yield pa.record_batch(
                    chunk.columns + columns, chunk.schema.names + arrow_schema.names
                )

    return df.mapInArrow(
        process_batches, StructType(df.schema.fields + response_schema.fields)
    )


def format_error(error: Exception) -> str:
    """Format an exception as ``<type>: <message>``, so the result is never empty."""
    return f"{type(error).__name__}: {error}"


def http_get(url: str, timeout: float = 10.0) -> tuple[int, str]:
    """Send a GET request and return (status, body). Raises only if no response is received."""
    request = urllib.request.Request(url, headers=_HEADERS)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as http_error:
        return http_error.code, http_error.read().decode(errors="replace")


def post_json(
    url: str, payload: Mapping, api_key: str | None, timeout: float = 60.0
) -> dict:
    """POST a JSON payload and return the parsed JSON response."""
    request = urllib.request.Request(
        url,
        json.dumps(payload).encode(),
        {**_HEADERS, "Content-Type": "application/json"},
    )
    if api_key:
        request.add_unredirected_header("Authorization", f"Bearer {api_key}")
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.load(response)
