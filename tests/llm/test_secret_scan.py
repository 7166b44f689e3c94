"""All credentials in this file are synthetic test data."""

import hashlib
import math
import re
from collections import Counter
from itertools import pairwise
from random import Random
from statistics import NormalDist
from string import ascii_letters, digits

import pytest
from pyspark.sql.functions import array, col, inline

from barloom.llm import queries
from barloom.llm.randomness import ENCODINGS, run_randomness_tests
from barloom.llm.secret_scan import compute_dismissal_thresholds, find_secrets
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_token_checks(spark, tokens):
    tokens_df = make_df(spark, "token string", [(token,) for token in tokens])
    return tokens_df.select(inline(array(run_randomness_tests(col("token"))))).collect()


def test_pattern_spans_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        "ToKeN",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "X9Y8Z7W6",
        "0a1b2c3d",
        "😀 ",
    ]
    texts = [
        "".join(rng.choices(fragments, [2, 1, 1, 3, 1, 1, 2, 4, 6, 2], k=60))
        for _ in range(80)
    ]
    texts += ["token=token =abcdefgh", "é password=hunter22 " * 20_000]
    result = rows_of(find_secrets(make_documents_df(spark, texts)))
    assert [[tuple(s) for s in spans if s.kind != "random"] for _, spans in result] == [
        reference_spans(text) for text in texts
    ]


def test_runs_and_serial_p_values_match_reference(spark):
    token = "3fa94c07be11d2680aa5e97c4b3d00f1"
    values = [int(digit, 16) for digit in token]
    normal = NormalDist()
    runs_stat = 31 - 2 * sum((a < 8) != (b < 8) for a, b in pairwise(values))
    serial_stat = sum((a - 7.5) * (b - 7.5) for a, b in pairwise(values)) / (255 / 12)
    [result] = run_token_checks(spark, [token])
    assert result.encoding == "hex"
    assert result.runs == pytest.approx(
        2 * normal.cdf(-abs(runs_stat) / math.sqrt(31)), 0.005
    )
    assert result.serial == pytest.approx(
        2 * normal.cdf(-abs(serial_stat) / math.sqrt(31)), 0.005
    )


def test_randomness_tests_are_calibrated_and_reject_non_random_tokens(spark):
    rng = Random(1)
    keys = [
        "".join(rng.choices("".join(e.classes), k=200))
        for e in ENCODINGS
        for _ in range(100)
    ]
    non_random = rng.choices("05a7c2e9", k=96), sorted(keys[0]), "0f1e2d3c4b5a69" * 4
    *random_rows, skewed, ordered, alternating = run_token_checks(
        spark, keys + ["".join(chars) for chars in non_random]
    )
    encoding_counts = Counter(row.encoding for row in random_rows)
    assert all(encoding_counts[encoding.name] >= 95 for encoding in ENCODINGS)
    for test_name in ("uniformity", "balance", "runs", "serial"):
        assert (
            0.06
            < sum(row[test_name] < 0.1 for row in random_rows) / len(random_rows)
            < 0.14
        )
    assert max(skewed.uniformity, ordered.serial, alternating.runs) < 1e-6


def test_thresholds_match_benjamini_hochberg_per_band(spark):
    rng = Random(2)
    scores_by_band = {
        8: [rng.randint(0, 300) for _ in range(200)],
        9: [0, 10, 105, 130],
        10: [3, 20],
    }
    rows = [
        (key, band, score)
        for band, scores in scores_by_band.items()
        for key, score in enumerate(scores)
    ]
    tokens_df = make_df(
        spark, "token_key long, band int, evidence int", rows + [(3, 9, 130)] * 50
    )
    thresholds = compute_dismissal_thresholds(tokens_df, 0.01)
    for band, scores in scores_by_band.items():
        ranked = enumerate(sorted(scores, reverse=True), 1)
        significant = [
            score
            for rank, score in ranked
            if 10 ** (-score / 50) <= 0.01 * rank / len(scores)
        ]
        assert thresholds[band] == min(significant, default=None)


def test_flags_random_keys_but_not_identifiers_with_edge_case_rows(spark):
    rng = Random(3)
    keys = ["".join(rng.choices(ascii_letters + digits, k=32)) for _ in range(100)]
    benign_text = (
        "internationalization_helpers AbstractSingletonProxyFactory " + "x" * 100_000
    )
    rows = [(n, f"é {key} {generate_text(rng, 5)}") for n, key in enumerate(keys)]
    rows += [(100, benign_text), (101, None), (101, None), (None, "")]
    result = rows_of(
        find_secrets(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    assert sum(spans == [("random", 2, 34)] for _, spans in result) >= 97
    assert [result[0], *result[101:]] == [(None, []), (100, []), (101, []), (101, [])]


def test_query_preserves_base_spans(spark, data_dir):
    rows_by_id = {row.doc_id: row for row in queries.secrets(spark, data_dir).collect()}
    for doc in read_table_rows(data_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, s)) for s in spans]
        kind_counts = Counter(s[0] for s in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert spans or not row.spans
