"""Quality rules with cutoffs calibrated to bound the false rejection rate.

A fixed base filter rejects texts that are too short or too repetitive. Cutoffs for the other rules
are calibrated per stratum on labelled documents; see ``risk_control``. Only built-in Spark
expressions are used, and each text's signals are computed once, within its own row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from barloom.functions.cells import evaluate_once
from barloom.llm.expressions import (
    WORD_PATTERN,
    nested_literal,
    get_array_elements,
    indices,
    let,
    text_or_empty,
    total,
)
from barloom.llm.risk_control import TOP_LEVEL, choose_cutoffs, exceeds_cutoffs
from barloom.sources.scratch import settle, workspace

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_START_BITS = 31


@dataclass(frozen=True)
class QualityRule:
    """A ratio of two signals where higher is worse. Candidate cutoffs range from 0 to ``top``."""

    name: str
    count: str
    per: str
    top: float = 1.0

    def level(self, signals: Column) -> Column:
        """Quantize the ratio to the integer scale used by the cutoffs."""
        ratio = coalesce(try_divide(signals[self.count], signals[self.per]), lit(0.0))
        return least(ceil(ratio / self.top * TOP_LEVEL), lit(TOP_LEVEL)).cast("int")


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines"),
    QualityRule("stutter", "n_stutter_words", "n_words"),
    QualityRule("capitals", "n_capitals", "word_chars"),
    QualityRule("long_words", "word_chars", "n_words", top=25.0),
    QualityRule("short_words", "n_words", "word_chars"),
)


@dataclass(frozen=True)
class Thresholds:
    """Cutoffs per stratum and rule. The pooled stratum comes first, then the named ``strata``."""

    stratum_column: str
    strata: list[str]
    cutoffs: list[list[int]]

    def failed_rules(self, signals: Column, stratum: Column) -> Column:
        """Return the names of the rules that a text fails."""
        failed = exceeds_cutoffs(
            _stratum_index(stratum, self.strata), _rule_levels(signals), self.cutoffs
        )
        names = lit([rule.name for rule in QUALITY_RULES])
        return array_compact(
            zip_with(failed, names, lambda fails, name: when(fails, name))
        )


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Add a ``signals`` struct column. Null text is treated as empty, so its counts are zero.

    - ``n_words``, ``word_chars``: word count and total word length in code points;
    - ``n_symbols``, ``n_capitals``: symbol and uppercase letter counts;
    - ``n_lines``, ``n_dup_lines``: lines containing a word, and how many duplicate an earlier line;
    - ``n_stutter_words``: words equal to the preceding word;
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence;
    - ``text_key``: a hash of the text, used to identify duplicates.
    """
    text = text_or_empty()

    def build_signals(words: Column, lines: Column) -> Column:
        adjacent_repeats = F.filter(words, lambda word, i: word == get(words, i - 1))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_stutter_words": size(adjacent_repeats),
            "n_repeat_words": _count_repeated_words(words),
            "text_key": xxhash64(text),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    signals = let(
        all_words,
        lambda words: let(lines_with_words, lambda lines: build_signals(words, lines)),
    )
    return docs.withColumn("signals", evaluate_once(signals))


def fails_base_filter(signals: Column) -> Column:
    """Return whether a text is too short or too repetitive, regardless of labels."""
    too_repetitive = (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * signals["n_words"]
    )
    return (signals["n_words"] < MIN_WORDS) | too_repetitive


def calibrate_thresholds(
    signals_df: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    max_false_rejection: float = 0.1,
    confidence: float = 0.95,
    min_stratum_labels: int = 1_000,
    max_strata: int = 200,
) -> Thresholds:
    """Calibrate cutoffs on all labelled documents that pass the base filter.

    ``labels`` has ``doc_id`` and ``quality``, where 1 is good. With probability ``confidence``, in
    all strata simultaneously, the rules reject at most ``max_false_rejection`` of the good
    documents that pass the base filter, provided the labelled ones are a random sample of them.

    A value of ``stratum_column`` gets its own stratum if it has at least ``min_stratum_labels``
    good labels and ranks in the top ``max_strata`` by that count. Other values and nulls are
    pooled, and the bound holds for the pool. Duplicate texts count once, and are good if any of
    their labels is good. Null labels are ignored.
    """
    signals = col("signals")
    scored = signals_df.filter(~fails_base_filter(signals)).select(
        "doc_id",
        col(stratum_column).cast("string").alias("name"),
        "signals.text_key",
        _rule_levels(signals).alias("levels"),
    )
    valid_labels = labels.select("doc_id", (col("quality") == 1).alias("good")).dropna()
    with workspace(signals_df.sparkSession):
        grouped = scored.join(valid_labels, "doc_id").groupBy(
            "name", "text_key", "levels"
        )
        labelled = settle(grouped.agg(F.max("good").alias("good")).drop("text_key"))
        good_counts = (
            labelled.filter("good AND name IS NOT NULL").groupBy("name").count()
        )
        eligible_strata = good_counts.filter(
            col("count") >= min_stratum_labels
        ).orderBy(desc("count"), "name")
        strata = [row["name"] for row in eligible_strata.take(max_strata)]
        holdout = labelled.withColumn("stratum", _stratum_index(col("name"), strata))
        cutoffs = choose_cutoffs(
            holdout,
            len(strata) + 1,
            len(QUALITY_RULES),
            max_false_rejection,
            confidence,
        )
    return Thresholds(stratum_column, strata, cutoffs)


def apply_quality_rules(signals_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the ``base_failed``, ``failed_rules`` and ``kept`` columns without dropping rows.

    Null and empty texts fail the base filter. A ratio equal to its cutoff passes.
    """
    base_failed = fails_base_filter(col("signals"))
    failed_rules = thresholds.failed_rules(
        col("signals"), col(thresholds.stratum_column)
    )
    return signals_df.withColumns(
        {
            "base_failed": base_failed,
            "failed_rules": failed_rules,
            "kept": ~base_failed & (size(failed_rules) == 0),
        }
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, stratum_column: str = "lang", **options
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``apply_quality_rules``, unchanged.

    ``options`` are passed to ``calibrate_thresholds``. Without labels, only the base filter
    applies. Duplicate rows get the same result, and empty input returns an empty DataFrame.
    """
    stratum = col(stratum_column).alias("stratum")
    packed = docs.select("doc_id", "text", stratum, struct("*").alias("doc"))
    signals_df = settle(compute_quality_signals(packed).drop("text"))
    results = apply_quality_rules(
        signals_df, calibrate_thresholds(signals_df, labels, "stratum", **options)
    )
    return results.filter("kept").select("doc.*")


def _rule_levels(signals: Column) -> Column:
    return array(*(rule.level(signals) for rule in QUALITY_RULES))


def _stratum_index(stratum: Column, strata: list[str]) -> Column:
    position = array_position(
        nested_literal(strata, "array<string>"), stratum.cast("string")
    )
    return coalesce(position, lit(0)).cast("int")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``WINDOW_WORDS`` words that occurs more than once.

    All n-grams are sorted by hash to find candidate duplicates, and the few candidates are then
    sorted by text to rule out hash collisions. Each start index is packed into the same number or
    string as its sort key, because structs sort much more slowly.
    """

    def encode_hash_entry(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*get_array_elements(words, start, WINDOW_WORDS)), _START_BITS
            )
            + start
        )

    def encode_text_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_START_BITS - 1).cast("int")
        return concat_ws(" ", *get_array_elements(words, start, WINDOW_WORDS), start)

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return total(transform(gaps, lambda gap: least(gap, lit(WINDOW_WORDS))))

    ngrams = transform(indices(size(words) - (WINDOW_WORDS - 1)), encode_hash_entry)
    candidates = _filter_duplicate_entries(
        ngrams, lambda entry: shiftright(entry, _START_BITS)
    )
    duplicates = _filter_duplicate_entries(
        transform(candidates, encode_text_entry),
        lambda entry: substring_index(entry, " ", WINDOW_WORDS),
    )
    starts = transform(
        duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return let(sort_array(starts), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. The key must be an entry's prefix."""

    def keep_duplicates(sorted_entries: Column, keys: Column) -> Column:
        def is_duplicate(_: Column, i: Column) -> Column:
            current_key = get(keys, i)
            return (current_key == get(keys, i - 1)) | (current_key == get(keys, i + 1))

        return F.filter(sorted_entries, is_duplicate)

    def filter_sorted(sorted_entries: Column) -> Column:
        return let(
            transform(sorted_entries, key),
            lambda keys: keep_duplicates(sorted_entries, keys),
        )

    return let(sort_array(entries), filter_sorted)
