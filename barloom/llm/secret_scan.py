"""Detect credentials with regex patterns and randomness tests, using only built-in expressions.

Every long token is scored by the ``randomness`` tests, whose null hypothesis is that the token is a
random key. A *discovery* is therefore a non-random token, such as a word, a path or a placeholder.
Discoveries are dismissed and the remaining tokens are reported. The Benjamini-Hochberg procedure is
applied to the distinct tokens of the whole corpus, which bounds the expected fraction of real keys
among the dismissed tokens. It runs separately for each length band, since the tests gain power with
length and the many short words must not determine the threshold for long tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    floor,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    log10,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from barloom.functions.cells import evaluate_once
from barloom.llm.expressions import nested_literal, let, prefix_sums, text_or_empty
from barloom.llm.randomness import run_randomness_tests
from barloom.sources.scratch import settle


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret; its capture ``group`` must be at least ``min_chars`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"
SECRET_KINDS = (*(spec.kind for spec in SECRET_PATTERNS), RANDOM_KIND)

MIN_TOKEN_CHARS = 20
FALSE_DISCOVERY_RATE = 0.01

# Token lengths are binned into two bands per doubling, and p-values are rounded up to a log10 grid.
_N_BANDS = 64
_STEPS_PER_DECADE = 50
_MIN_P_VALUE = 1e-20


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    min_token_chars: int = MIN_TOKEN_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``) for each row of ``docs``.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then in
    ``SECRET_KINDS`` order. Spans of the same kind are leftmost, non-overlapping matches; spans of
    different kinds may overlap. Null and empty texts have no spans. Null ids and duplicate rows are
    preserved, and empty input produces empty output.
    """
    if not 0 < false_discovery_rate < 1 or min_token_chars < 2:
        raise ValueError(
            "false_discovery_rate must lie between 0 and 1, min_token_chars above 1"
        )
    text = text_or_empty()
    scan_result = struct(
        concat(*(_find_pattern_spans(text, spec) for spec in SECRET_PATTERNS)).alias(
            "shaped"
        ),
        _score_tokens(text, min_token_chars).alias("tokens"),
    )
    scanned = docs.select("doc_id", evaluate_once(scan_result).alias("found"))
    scanned = settle(scanned.select("doc_id", "found.*"))
    thresholds = compute_dismissal_thresholds(
        scanned.select(inline("tokens")), false_discovery_rate
    )

    def looks_random(token: Column) -> Column:
        threshold = get(nested_literal(thresholds, "array<int>"), token["band"])
        return isnull(threshold) | (token["evidence"] < threshold)

    random_spans = transform(
        F.filter("tokens", looks_random),
        lambda token: _to_sortable_span(token, RANDOM_KIND),
    )
    spans = transform(sort_array(concat("shaped", random_spans)), _to_named_span)
    return scanned.select("doc_id", spans.alias("spans"))


def evidence_score(p_value: Column) -> Column:
    """Quantize ``-log10(p_value)`` to an integer number of grid steps."""
    neg_log_p = -log10(greatest(p_value, lit(_MIN_P_VALUE)))
    return floor(neg_log_p * _STEPS_PER_DECADE).cast("int")


def compute_dismissal_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> list[int | None]:
    """Return each band's minimum ``evidence`` to dismiss a token, or ``None`` if no token qualifies.

    ``tokens`` must have ``token_key``, ``band`` and ``evidence``. The Benjamini-Hochberg step-up
    procedure runs on a histogram to avoid sorting all of a band's tokens in a single task.
    """
    distinct_tokens = tokens.select("token_key", "band", "evidence").distinct()
    histogram = distinct_tokens.groupBy("band", "evidence").count()
    band_window = Window.partitionBy("band")
    rank_fraction = F.sum("count").over(band_window.orderBy(desc("evidence"))) / F.sum(
        "count"
    ).over(band_window)
    p_value = F.pow(10, -col("evidence") / _STEPS_PER_DECADE)
    significant = histogram.withColumn("share", rank_fraction).filter(
        p_value <= col("share") * false_discovery_rate
    )
    thresholds = dict(significant.groupBy("band").agg(F.min("evidence")).collect())
    return [thresholds.get(band) for band in range(_N_BANDS)]


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return each leftmost regex ``match`` with its ``start`` and ``end`` offsets.

    ``pattern`` must not match the empty string.
    """

    def add_offsets(matches: Column) -> Column:
        def to_match_struct(match: Column, end: Column) -> Column:
            start = end - length(match)
            return struct(match.alias("match"), start.alias("start"), end.alias("end"))

        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        with_offsets = zip_with(matches, prefix_sums(offset_deltas), to_match_struct)
        return when(size(matches) > 0, with_offsets).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _find_pattern_spans(text: Column, spec: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        value = regexp_extract(match["match"], spec.pattern, spec.group)
        return length(value) >= spec.min_chars

    matches = F.filter(find_matches_with_offsets(text, spec.pattern), is_long_enough)
    return transform(matches, lambda match: _to_sortable_span(match, spec.kind))


def _score_tokens(text: Column, min_chars: int) -> Column:
    def score_token(match: Column) -> Column:
        token = match["match"]
        return struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            xxhash64(token).alias("token_key"),
            floor(2 * log2(length(token))).cast("int").alias("band"),
            evidence_score(run_randomness_tests(token)["p_value"]).alias("evidence"),
        )

    return transform(
        find_matches_with_offsets(text, f"[A-Za-z0-9+/_-]{{{min_chars},}}"), score_token
    )


def _to_sortable_span(match: Column, kind: str) -> Column:
    """Build a span struct that sorts in output order: by start, then kind."""
    kind_order = lit(SECRET_KINDS.index(kind)).alias("order")
    return struct(match["start"].alias("start"), kind_order, match["end"].alias("end"))


def _to_named_span(span: Column) -> Column:
    kind = get(lit(list(SECRET_KINDS)), span["order"]).alias("kind")
    return struct(kind, span["start"].alias("start"), span["end"].alias("end"))
