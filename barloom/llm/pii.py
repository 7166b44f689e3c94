"""Detect PII with regex patterns, plus a neural tagger for values the patterns miss.

The tagger has a few thousand weights and is trained on a bounded sample of labelled spans.
Inference covers every character of every text and runs in the scan task, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, get, pmod, struct, xxhash64

from barloom.llm import tagger
from barloom.llm.expressions import text_or_empty
from barloom.llm.pii_examples import (
    extract_excerpts,
    is_unambiguous,
    generate_augmented_examples,
)
from barloom.llm.pii_patterns import PII_KINDS, is_plausible_pii, pattern_spans
from barloom.llm.tagger import Example, Span, Tagger
from barloom.operators.keyed import earliest

EXAMPLES_PER_KIND = 1_000
TRAINING_STEPS = 1_000
TRAINING_STARTS = 6
TARGET_VALIDATION_SCORE = 0.97

_VALIDATION_EXAMPLES = 3_000

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def detect_pii(docs: DataFrame, model: Tagger | None = None) -> DataFrame:
    """Add ``pattern_spans`` (regex matches) and ``spans`` (regex matches plus model predictions).

    A span has a ``kind`` and a ``start`` and exclusive ``end`` in code points; both arrays are
    sorted by kind in ``PII_KINDS`` order and then by start. A predicted span is added if it passes
    validation for its kind, such as the Luhn check, and overlaps no regex match. Without a model,
    the result can be used as labelled data for ``train_tagger``.

    Null and empty texts have no spans. All rows are kept; empty input returns an empty DataFrame.
    """
    result_type = pa.struct(
        {"pattern_spans": _SPANS_ARROW_TYPE, "spans": _SPANS_ARROW_TYPE}
    )

    @arrow_udf(f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}")
    def detect_spans(text_array: pa.Array) -> pa.Array:
        texts = text_array.to_pylist()
        predictions = model.spans(texts) if model else ([] for _ in texts)
        return pa.array(
            list(map(_merge_with_pattern_spans, texts, predictions)), result_type
        )

    scanned = docs.withColumn("spans", detect_spans(text_or_empty()))
    return scanned.withColumns({name: col("spans")[name] for name in result_type.names})


def train_tagger(
    labelled: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    examples_per_kind: int = EXAMPLES_PER_KIND,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
    max_attempts: int = TRAINING_STARTS,
) -> Tagger | None:
    """Train a tagger on the ``text`` and ``spans`` columns, or return None if no span is usable.

    The sample is bounded and independent of partitioning: for each of ``kinds``, and for text
    without spans, short excerpts are hashed into ``examples_per_kind`` buckets and one is kept per
    bucket. Null texts are treated as empty. Null spans, empty spans and other kinds are ignored.

    The network is small enough that about half of all random initializations end up confusing the
    numeric kinds. Up to ``max_attempts`` models are therefore trained, stopping once one reaches
    ``TARGET_VALIDATION_SCORE`` on fresh augmentations of the sample. The best model is returned;
    ties go to the first.
    """
    if max_attempts < 1:
        raise ValueError("starts must be positive")
    valid_spans = F.filter(
        "spans", lambda s: s["kind"].isin(list(kinds)) & (s["start"] < s["end"])
    )
    rows = labelled.select(text_or_empty().alias("text"), valid_spans.alias("spans"))
    excerpts = rows.mapInArrow(
        _extract_excerpt_batches, f"text string, spans {SPANS_SCHEMA}"
    )
    kind = get("spans", 0)["kind"]
    sample_hash = xxhash64("text", "spans")
    bucket = struct(kind, pmod(sample_hash, examples_per_kind))
    bucketed = excerpts.select(
        sample_hash.alias("draw"), "text", "spans", bucket.alias("slot")
    )
    sampled_rows = sorted(earliest(bucketed, ["slot"], "draw").drop("slot").collect())
    examples = [
        Example(text, [Span(*span) for span in spans])
        for _, text, spans in sampled_rows
    ]
    if not any(example.spans for example in examples):
        return None
    validation_set = list(
        islice(
            generate_augmented_examples(examples, Random("validation")),
            _VALIDATION_EXAMPLES,
        )
    )
    best_model, best_score = None, -1.0
    for attempt_seed in range(seed * max_attempts, (seed + 1) * max_attempts):
        model = tagger.train(
            generate_augmented_examples(examples, Random(attempt_seed)),
            kinds,
            steps,
            attempt_seed,
        )
        if (score := model.score(validation_set)) > best_score:
            best_model, best_score = model, score
        if best_score >= TARGET_VALIDATION_SCORE:
            break
    return best_model


def _merge_with_pattern_spans(
    text: str, guessed: list[Span]
) -> tuple[list[Span], list[Span]]:
    """Return the regex spans, and their union with the valid, non-overlapping predicted spans."""
    regex_spans = pattern_spans(text)
    guessed = [
        span
        for span in guessed
        if is_plausible_pii(span.kind, text[span.start : span.end])
    ]
    if not guessed:
        return regex_spans, regex_spans
    regex_mask = bytearray(max(span.end for span in regex_spans + guessed))
    for span in regex_spans:
        regex_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    new_spans = [
        span for span in guessed if regex_mask.find(1, span.start, span.end) < 0
    ]
    rank = {kind: i for i, kind in enumerate(PII_KINDS)}
    return regex_spans, sorted(
        regex_spans + new_spans, key=lambda span: (rank.get(span.kind, len(rank)), span)
    )


def _extract_excerpt_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    excerpt_type = pa.struct({"text": pa.string(), "spans": _SPANS_ARROW_TYPE})
    for batch in batches:
        excerpts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            candidates = extract_excerpts(
                text, [Span(**span) for span in spans or ()], Random(len(text))
            )
            excerpts += filter(is_unambiguous, candidates)
        yield pa.RecordBatch.from_struct_array(pa.array(excerpts, excerpt_type))
