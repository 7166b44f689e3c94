import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from barloom.llm import quality, queries
from barloom.llm.risk_control import TOP_LEVEL, binomial_cdf, choose_cutoffs
from tests.llm.support import (
    make_documents_df,
    are_conflicting_columns_preserved,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import make_df, get_query_plan, rows_of

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
HOLDOUT_SCHEMA = "stratum int, good boolean, levels array<int>"
LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_signals_match_reference_without_python_udfs_or_shuffle(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "ab ", "\n", "#", "😀\xa0", "\r\n", "\t"]
    texts = [
        "".join(rng.choices(fragments, [6, 6, 1, 2, 1, 1, 1, 1], k=n))
        for n in range(120)
    ]
    texts += [None, "x " * 50_000, generate_text(rng, 30_000) * 2]
    signals_df = quality.compute_quality_signals(make_documents_df(spark, texts))
    counts_df = signals_df.select(
        "doc_id", *(f"signals.{name}" for name in COUNT_COLUMNS)
    )
    assert not re.search("Python|Arrow|Exchange", get_query_plan(counts_df))
    assert rows_of(counts_df) == [
        (n, *reference_counts(text or "")) for n, text in enumerate(texts)
    ]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 300), (3, 300), (10, 10), (150, 10_000), (1_100, 60_000)]
    cdf_df = make_df(spark, "k long, n long", cases).withColumn(
        "p", binomial_cdf(col("k"), col("n"), 0.02)
    )
    for k, n, probability in cdf_df.collect():
        numerator = sum(math.comb(n, i) * 49 ** (k - i) for i in range(k + 1)) * 49 ** (
            n - k
        )
        assert probability == pytest.approx(float(Fraction(numerator, 50**n)), rel=1e-8)


def test_false_rejection_bound_holds_per_stratum_with_overlapping_classes(spark):
    rng = Random(1)
    max_levels = [40 + 2 * stratum for stratum in range(20)]
    rows = [
        (s, True, [rng.randint(1, max_level)])
        for s, max_level in enumerate(max_levels)
        for _ in range(800)
    ]
    rows += [(s, False, [level]) for s in range(20) for level in range(1, 101)] * 40
    cutoffs = choose_cutoffs(
        make_df(spark, HOLDOUT_SCHEMA, rows), 20, 1, max_rate=0.2, confidence=0.95
    )
    true_rates = [
        1 - cutoff / max_level for [cutoff], max_level in zip(cutoffs, max_levels)
    ]
    assert 0.08 < min(true_rates) and max(true_rates) <= 0.2


def test_multiple_testing_correction_requires_more_labels(spark):
    holdout_df = make_df(
        spark, HOLDOUT_SCHEMA, [(0, True, [0])] * 30 + [(0, False, [50])] * 5
    )
    assert choose_cutoffs(holdout_df, 1, 1, 0.1, 0.95) == [[49]]
    assert choose_cutoffs(holdout_df, 2, 1, 0.1, 0.95) == [[TOP_LEVEL]] * 2


def test_cutoffs_are_per_stratum_and_small_strata_are_pooled(spark):
    rng = Random(2)

    def make_text(n_symbols):
        return " ".join(
            word + "#" * (i < n_symbols)
            for i, word in enumerate(generate_words(rng, 20))
        )

    doc_specs = (
        [("code", 8, 1)] * 150
        + [("code", 18, 0)] * 20
        + [("en", 0, 1), (None, 0, 1)] * 70
    )
    doc_specs += [("en", 8, 0), (None, 8, 0)] * 10
    rows = [
        (n, make_text(n_symbols), lang)
        for n, (lang, n_symbols, _) in enumerate(doc_specs)
    ]
    docs = make_df(spark, "doc_id long, text string, lang string", rows)
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, spec[2]) for n, spec in enumerate(doc_specs)]
    )
    filtered_df = quality.drop_low_quality(
        docs, labels, max_false_rejection=0.3, min_stratum_labels=100
    )
    assert rows_of(filtered_df, "doc_id") == [
        (n,) for n, spec in enumerate(doc_specs) if spec[2]
    ]


def test_query_rejects_low_quality_and_keeps_high_quality_documents(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_rules(spark, data_dir).collect()
    }
    for doc in read_table_rows(data_dir, "documents"):
        row, counts = rows_by_id[doc["doc_id"]], reference_counts(doc["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)
    confusion_matrix = Counter(
        (label["quality"], rows_by_id[label["doc_id"]].kept)
        for label in read_table_rows(data_dir, "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_applies_only_base_rules_to_edge_case_rows_without_usable_labels(spark):
    valid_text = generate_text(Random(3), 10)
    rows = [
        (1, None),
        (2, ""),
        (3, valid_text),
        (3, valid_text),
        (None, valid_text),
        (4, "nine " * 9),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "lang", lit(None)
    )
    result = quality.drop_low_quality(
        docs, make_df(spark, LABELS_SCHEMA, [(3, None), (None, 0)])
    ).collect()
    assert sorted(row.doc_id or 0 for row in result) == [0, 3, 3]
    assert are_conflicting_columns_preserved(result)
