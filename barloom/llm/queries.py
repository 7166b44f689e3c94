"""Report queries that run each corpus operator on a full table with default parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from barloom.llm import pii, quality, secret_scan
from barloom.llm.decontamination import flag_contaminated
from barloom.llm.expressions import format_spans
from barloom.llm.language_id import identify_languages, fit_prototypes
from barloom.llm.line_dedup import remove_repeated_runs
from barloom.llm.packing import plan_batches
from barloom.llm.simhash import label_near_duplicates
from barloom.llm.substring_dedup import remove_repeated_passages
from barloom.llm.tables import load_corpus_table
from barloom.llm.tokens import Tokenizer
from barloom.llm.warc import read_warc, write_warc
from barloom.sources.scratch import scratch_folder, settle


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping the first occurrence."""
    return remove_repeated_runs(_load_texts(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document, using the regex matches as training labels for the tagger."""
    docs = _load_texts(spark, data_dir)
    detections = pii.detect_pii(docs, pii.train_tagger(pii.detect_pii(docs)))
    return detections.select(
        "doc_id", *_span_report_columns(pii.PII_KINDS, col("pattern_spans"))
    )


def warc_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``output`` or a scratch folder, then read back the metadata."""
    path = output or scratch_folder(spark, "warc")
    write_warc(load_corpus_table(spark, data_dir, "pages"), path)
    return read_warc(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials and random-looking tokens in every document."""
    detections = secret_scan.find_secrets(_load_texts(spark, data_dir))
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return detections.select("doc_id", *_span_report_columns(kinds, pattern_spans))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules to every document, with cutoffs calibrated per language on ``labels``."""
    docs = load_corpus_table(spark, data_dir, "documents")
    signals_df = settle(
        quality.compute_quality_signals(docs).select("doc_id", "lang", "signals")
    )
    thresholds = quality.calibrate_thresholds(
        signals_df, load_corpus_table(spark, data_dir, "labels")
    )
    signal_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.apply_quality_rules(signals_df, thresholds).select(
        "doc_id",
        *(f"signals.{name}" for name in signal_names),
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 10% of its characters edited."""
    benchmark = load_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_load_texts(spark, data_dir), benchmark).drop("text")


def packing(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign a batch and slot to every sequence of every document."""
    return plan_batches(
        _load_texts(spark, data_dir), Tokenizer(spark, vocabulary)
    ).drop("text_key")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 20% ``held_out`` split from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = load_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = identify_languages(docs, fit_prototypes(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near duplicate in an earlier document."""
    return remove_repeated_passages(_load_texts(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = label_near_duplicates(_load_texts(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _span_report_columns(kinds: Sequence[str], base_spans: Column) -> list[Column]:
    """Build the report columns for detected spans.

    These are per-kind counts and a digest of ``base_spans``, all ``spans`` formatted as text, and
    the number of spans added beyond ``base_spans``.
    """

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(base_spans)).cast("long").alias("n_added"),
    ]
