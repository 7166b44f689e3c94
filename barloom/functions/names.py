"""Encode and decode tickers for use in file names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    translate,
    url_encode,
    when,
)

# File name escape sequences and their decoded values; the percent sign is decoded last.
_ESCAPES = {"%2F": "/", "%00": "\0", "%2E": ".", "%-": "", "%25": "%"}
# Names too long for one path segment are split into directories, each ending with this marker.
CONTINUATION_MARKER = "%+/"
_MAX_SEGMENT_BYTES = 240


def ticker_to_file_stem(ticker: Column | str) -> Column:
    """Return a ticker's file stem for daily downloads, replacing every ``.`` with ``_``."""
    return translate(ticker, ".", "_")


def percent_encode(text: Column) -> Column:
    """Escape every UTF-8 byte but ASCII letters, digits, ``.``, ``-`` and ``_`` for a URL path."""
    form_encoded = url_encode(text)
    return replace(replace(form_encoded, lit("+"), lit("%20")), lit("*"), lit("%2A"))


def escape_file_name(name: Column) -> Column:
    """Escape an arbitrary name for safe use in a file path. Ordinary tickers are unchanged."""
    escaped = regexp_replace(name, r"%(?=2[5EF]|00|[-+])", "%25")
    for pattern, escape in (
        ("/", "%2F"),
        (r"\x00", "%00"),
        (r"\.\z", "%2E"),
        (r"\A\z", "%-"),
    ):
        escaped = regexp_replace(escaped, pattern, escape)
    segment_pattern = rf"(?s).{{{_MAX_SEGMENT_BYTES // 4}}}(?=.)"
    is_path_safe = name.rlike(rf"\A[\w.^=-]{{1,{_MAX_SEGMENT_BYTES}}}(?<!\.)\z")
    return when(is_path_safe, name).otherwise(
        regexp_replace(escaped, segment_pattern, f"$0{CONTINUATION_MARKER}")
    )


def unescape_file_name(name: Column) -> Column:
    """Decode a name produced by ``escape_file_name``."""
    for escape, decoded in {CONTINUATION_MARKER: "", **_ESCAPES}.items():
        name = replace(name, lit(escape), lit(decoded))
    return name
