"""Deduplicate lines, or only longer runs of lines, using winnowing. The first occurrence is kept.

Each n-gram of ``gram`` consecutive lines is hashed, and the minimum hash in each window of n-grams
becomes a fingerprint. A window covers ``min_run`` lines, so identical runs of that length always
select the same fingerprint (Schleimer, Wilkerson and Aiken, 2003). Only fingerprints are shuffled,
each with the hashes of a few context lines.

Positions with equal fingerprints are extended in both directions over that context. This is done
per group, not per pair: positions that still match after the same extension form a smaller group,
in which all but the earliest are duplicates. Overlapping duplicates combine into the maximal match.
The cost therefore stays linear under skew, such as a third of the corpus sharing one footer, and an
earlier, shorter match never hides a longer one.

By default a run is one line, since a line is often a whole paragraph or footer. Every line is then
a fingerprint and only its first occurrence is kept, regardless of its length or frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    btrim,
    col,
    collect_set,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from barloom.llm.expressions import (
    WHITESPACE_CHARS,
    get_array_elements,
    indices,
    let,
    remove_ranges,
)
from barloom.llm.frames import ROW_KEY, apply_findings, row_key_columns
from barloom.operators.keyed import join_group_lookup, link_duplicates_to_earliest
from barloom.sources.scratch import settle, workspace

MIN_RUN_LINES = 1
NGRAM_SIZE = 1


def remove_repeated_runs(
    docs: DataFrame, min_run: int = MIN_RUN_LINES, gram: int = NGRAM_SIZE
) -> DataFrame:
    """Remove the lines found by ``find_repeated_runs`` and add ``n_lines_removed``.

    Other lines are preserved byte for byte. Null text stays null, and a text with all its lines
    removed becomes empty. All rows are preserved, and empty input returns an empty DataFrame.
    """
    runs = find_repeated_runs(docs, min_run, gram)
    duplicate_ranges = runs.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("cuts")
    )
    lines = split("doc.text", "\n")
    remaining_lines = remove_ranges(lines, col("cuts"))
    is_unchanged = isnull("cuts")
    return apply_findings(
        docs,
        duplicate_ranges,
        text=when(is_unchanged, col("doc.text")).otherwise(
            array_join(remaining_lines, "\n")
        ),
        n_lines_removed=when(is_unchanged, 0)
        .otherwise(size(lines) - size(remaining_lines))
        .cast("long"),
    )


def find_repeated_runs(
    docs: DataFrame, min_run: int = MIN_RUN_LINES, gram: int = NGRAM_SIZE
) -> DataFrame:
    """Find every run of ``min_run`` lines that duplicates an earlier run.

    Columns: ``doc_id``, ``text_key``, the line numbers ``start`` and exclusive ``end``, and
    ``source_doc_id``. A run appears once per matching fingerprint, and longer duplicates appear as
    overlapping runs.

    Lines are split on line feeds and trimmed before comparison; blank lines are ignored and don't
    break a run. An earlier run is in a document with a lower id, or entirely before the duplicate
    in the same text. Duplicate rows count as one document, different texts with the same id are
    ordered by hash, and rows with a null id are ignored.
    """
    if not 1 <= gram <= min_run:
        raise ValueError("gram must be from 1 to min_run")
    with workspace(docs.sparkSession) as persist_result:
        fingerprints = settle(
            winnow_fingerprints(docs.filter(isnotnull("doc_id")), min_run, gram)
        )
        counts = fingerprints.groupBy("fingerprint").agg(count("*").alias("n_rows"))
        matched = join_group_lookup(
            fingerprints, settle(counts.filter("n_rows > 1")), ["fingerprint"], "match"
        )
        extended = matched.filter(isnotnull("match")).select(
            *ROW_KEY, "fingerprint", inline(_extend_fingerprint(col("around"), min_run))
        )
        runs = link_duplicates_to_earliest(
            settle(extended), ["fingerprint", "run"], [*ROW_KEY, "end"]
        )
        is_later = struct(*ROW_KEY, col("start").alias("end")) >= col("earliest")
        source_doc_id = col("earliest.doc_id").alias("source_doc_id")
        return persist_result(
            runs.filter(is_later).select(*ROW_KEY, "start", "end", source_doc_id)
        )


def winnow_fingerprints(
    docs: DataFrame, min_run: int = MIN_RUN_LINES, gram: int = NGRAM_SIZE
) -> DataFrame:
    """Return each winnowed ``fingerprint`` of each text, with its context lines in ``around``."""
    window_size = min_run - gram + 1

    def winnow(lines: Column, gram_hashes: Column) -> Column:
        def window_argmin(start: Column) -> Column:
            offset = let(
                array(*get_array_elements(gram_hashes, start, window_size)), _argmin
            )
            return start + offset

        def build_fingerprint(pos: Column) -> Column:
            lookback = window_size - 1
            context = array_compact(
                array(*get_array_elements(lines, pos - lookback, lookback + min_run))
            )
            return struct(
                get(gram_hashes, pos).alias("fingerprint"), context.alias("around")
            )

        min_positions = transform(
            indices(size(gram_hashes) - (window_size - 1)), window_argmin
        )
        return transform(array_distinct(min_positions), build_fingerprint)

    def fingerprint_lines(lines: Column) -> Column:
        starts = indices(size(lines) - (gram - 1))
        gram_hashes = transform(starts, lambda pos: _hash_run(lines, pos, gram))
        return let(gram_hashes, lambda hashes: winnow(lines, hashes))

    keyed_docs = docs.select(*row_key_columns(), "text")
    return keyed_docs.select(
        *ROW_KEY, inline(let(_hash_lines(col("text")), fingerprint_lines))
    )


def _hash_lines(text: Column) -> Column:
    """Return the ``number`` and ``hash`` of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(WHITESPACE_CHARS))
        return when(
            trimmed != "",
            struct(line_number.alias("number"), xxhash64(trimmed).alias("hash")),
        )

    return array_compact(transform(split(text, "\n"), hash_line))


def _argmin(hashes: Column) -> Column:
    return (array_position(hashes, array_min(hashes)) - 1).cast("int")


def _hash_run(lines: Column, start: Column, length: int) -> Column:
    return xxhash64(
        *(line["hash"] for line in get_array_elements(lines, start, length))
    )


def _extend_fingerprint(context: Column, min_run: int) -> Column:
    """Return every extension of a fingerprint, backwards and forwards, to ``min_run`` lines."""

    def build_run(pos: Column) -> Column:
        return struct(
            _hash_run(context, pos, min_run).alias("run"),
            get(context, pos)["number"].alias("start"),
            (get(context, pos + (min_run - 1))["number"] + 1).alias("end"),
        )

    return transform(indices(size(context) - (min_run - 1)), build_run)
