from random import Random

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
    normalize_text,
)
from barloom.llm.edit_distance import min_edit_distance
from barloom.llm.tables import CORPUS_TABLES
from tests.llm.support import (
    make_documents_df,
    are_conflicting_columns_preserved,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of


def reference_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring of ``text``, by dynamic programming."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(rng, text, n_edits, alphabet="abcé"):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_bit_parallel_edit_distance_matches_reference():
    rng = Random(0)
    for _ in range(200):
        pattern, text = (
            "".join(rng.choices("ab€", k=rng.randint(1, 150))) for _ in range(2)
        )
        assert min_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize("rate", [0, 0.01, 0.1, 0.3])
def test_piece_index_finds_all_matches_within_max_edit_distance(rate):
    rng = Random(1)

    def make_noise(max_length):
        return "".join(rng.choices("abcéi", k=rng.randint(0, max_length)))

    items = [make_noise(250).ljust(20, "a") for _ in range(8)] + ["ab" * 30]
    texts = [
        make_noise(30)
        + apply_random_edits(rng, item, rng.randint(0, int(1.6 * rate * len(item)) + 1))
        + make_noise(30)
        for item in items * 7
    ]
    expected = {
        (text_index, item_index, distance)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (distance := reference_edit_distance(item, text)) <= int(rate * len(item))
    }
    assert 10 < len(expected)
    assert set(PieceIndex(items, rate).search(texts)) == expected


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = {
        row["item_id"]: normalize_text(row["text"])
        for row in read_table_rows(data_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    result = queries.decontamination(spark, data_dir).collect()
    assert len(result) == len(texts) and exact_match_ids
    assert {row.doc_id for row in result if row.distance == 0} == exact_match_ids
    for row in filter(lambda row: row.contaminated, result):
        assert row.distance == reference_edit_distance(
            items[row.closest_item_id], texts[row.doc_id]
        )


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    rng = Random(2)
    item_a = generate_text(rng, 30)
    item_b = generate_text(rng, 30)
    items = [
        (1, item_a),
        (1, item_a),
        (2, item_b),
        (3, item_b),
        (4, None),
        (5, ""),
        (6, "yes"),
    ]
    benchmark = make_df(spark, CORPUS_TABLES["benchmark"], items)
    long_text = f"{generate_text(rng, 400_000)} {item_b[:50]}??{item_b[52:]}"
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, long_text),
        (4, long_text),
        (None, item_a.upper()),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (5, item_a[:90]), (6, item_a[90:])])
    )
    matches_df = find_benchmark_matches(docs, benchmark, block_chars=450)
    assert rows_of(matches_df, "doc_id", "item_id", "distance") == [
        (None, 1, 0),
        (4, 2, 2),
        (4, 3, 2),
    ]
    flagged_df = flag_contaminated(docs, benchmark).filter("contaminated")
    closest_matches = rows_of(flagged_df, "doc_id", "n_items", "closest_item_id")
    assert closest_matches == [(None, 1, 1), (4, 2, 2), (4, 2, 2)]
    clean_rows = drop_contaminated(docs, benchmark).collect()
    assert sorted(row.doc_id for row in clean_rows) == [1, 2, 3, 5, 6]
    assert are_conflicting_columns_preserved(clean_rows)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 8
