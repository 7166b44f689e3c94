"""All addresses and numbers in this file are synthetic test data."""

import hashlib
import re
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from barloom.llm import bilstm, crf, pii, queries
from barloom.llm.pii_patterns import PII_KINDS, is_plausible_pii, pattern_spans
from barloom.llm.tables import load_corpus_table
from barloom.llm.tagger import WINDOW_CHARS, Example, Span
from tests.llm.support import (
    make_documents_df,
    are_conflicting_columns_preserved,
    read_table_rows,
    with_conflicting_columns,
)


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def compute_path_scores(emissions, transitions):
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(transitions[tag_pair] for tag_pair in pairwise((0, *path, 0)))
        for path in product(range(len(transitions)), repeat=len(emissions))
    }


@pytest.fixture(scope="module")
def model(spark, data_dir):
    docs = load_corpus_table(spark, data_dir, "documents").filter("doc_id % 2 = 0")
    return pii.train_tagger(pii.detect_pii(docs))


def test_pattern_spans_match_reference_regexes():
    rng = Random(0)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "b.c",
        "1.2",
        "255",
        "256",
        "+1",
        " ",
        "-",
        "4242" * 2,
        "٣😀",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(3000)]
    assert {span.kind for text in texts for span in pattern_spans(text)} == set(
        PII_KINDS
    )
    assert all(pattern_spans(text) == reference_spans(text) for text in texts)
    assert (
        pattern_spans("a" * 10**6 + " @ " + "1" * 10**6 + " 1.1.1." + "9" * 10**4) == []
    )


def test_crf_matches_exhaustive_path_enumeration():
    rng = np.random.default_rng(1)
    transitions = rng.uniform(-1, 1, (3, 3))
    lengths = np.array([1, 5, 2, 5, 3] * 4)
    emissions = rng.normal(0, 2, (lengths.sum(), 3))
    expected_tags = []
    for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1]):
        scores = compute_path_scores(seq_emissions, transitions)
        expected_tags += (path := max(scores, key=scores.get))
        loss, _, _ = crf.compute_nll_gradients(
            seq_emissions[:, :, None], transitions, np.c_[list(path)]
        )
        assert loss == pytest.approx(
            np.logaddexp.reduce(list(scores.values())) - scores[path]
        )
    assert crf.viterbi_decode(emissions, transitions, lengths).tolist() == expected_tags
    non_entity_mask = ~crf.entity_candidate_mask(emissions[:, :, None], transitions)[
        :, 0
    ]
    assert non_entity_mask.any() and not np.array(expected_tags)[non_entity_mask].any()


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(2)
    initial_weights = bilstm.init_network(5, 3, 2, 3, rng)
    network = bilstm.BiLstmWeights(
        *(array + rng.normal(0, 0.3, array.shape) for array in initial_weights)
    )
    symbols = rng.integers(0, 5, (7, 4))
    tags = rng.integers(0, 3, (7, 4))
    loss, gradients, _ = bilstm.compute_gradients(network, symbols, tags)
    for weights, gradient in zip(network, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            emissions = bilstm.compute_emissions(network, symbols)
            perturbed_loss, _, _ = crf.compute_nll_gradients(
                emissions, network.transitions, tags
            )
            weights[index] -= 1e-7
            assert (perturbed_loss - loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_tagger_spans_are_accurate_on_held_out_documents(model, data_dir):
    texts = [
        row["text"]
        for row in read_table_rows(data_dir, "documents")
        if row["doc_id"] % 2
    ]
    expected = {
        (n, span) for n, text in enumerate(texts) for span in pattern_spans(text)
    }
    predicted = {
        (n, span)
        for n, spans in enumerate(model.spans(texts))
        for span in spans
        if is_plausible_pii(span.kind, texts[n][span.start : span.end])
    }
    assert len(expected) > 10
    assert len(predicted & expected) >= 0.95 * max(len(expected), len(predicted))


def test_spans_are_not_split_at_window_boundaries(model):
    texts = [
        f"{'the end ' * 50:.{n}} at (415) 555-0132 and on"
        for n in range(WINDOW_CHARS + 30)
    ]
    assert list(model.spans(texts)) == [
        [("phone", n + 4, n + 18)] for n in range(len(texts))
    ]


def test_tagger_supplements_pattern_spans_with_edge_case_rows(spark, model):
    text = "é write to ann@mail.example.org or call 415-555-0132 about version 2.0 on 2024-05-17"
    text += " and order 1234567812345678"
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, "the end " * 50_000 + text),
    ]
    result = pii.detect_pii(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()
    result.sort(key=lambda row: row.doc_id or 4)
    assert are_conflicting_columns_preserved(result)
    assert [len(row.pattern_spans) for row in result] == [0, 0, 1, 1, 1]
    entities = [
        [(s.kind, row.text[s.start : s.end]) for s in row.spans] for row in result
    ]
    assert (
        entities
        == [[]] * 2
        + [[("email", "ann@mail.example.org"), ("phone", "415-555-0132")]] * 3
    )


def test_score_counts_exact_matches_and_skips_truncated_examples(model):
    text = "the end at (415) 555-0132 and on"
    exact, mismatched, truncated = (
        Example(text, [Span("phone", 11, end)]) for end in (25, 20, 99)
    )
    assert [
        model.score(examples)
        for examples in ([exact, truncated], [exact, mismatched], [])
    ] == [1, 0.5, 0]


def test_train_tagger_returns_none_without_labelled_spans(spark):
    assert (
        pii.train_tagger(pii.detect_pii(make_documents_df(spark, [None, "", "plain"])))
        is None
    )


def test_query_preserves_base_spans_and_rarely_flags_clean_documents(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    for doc in read_table_rows(data_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        serialized_spans, kind_counts = [":".join(map(str, s)) for s in spans], Counter(
            s[0] for s in spans
        )
        assert row[1:5] == tuple(kind_counts[kind] for kind in PII_KINDS)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert sum(row.n_added > 0 for row in rows_by_id.values()) <= 0.005 * len(
        rows_by_id
    )
