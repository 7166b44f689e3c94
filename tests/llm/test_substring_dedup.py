from collections import defaultdict
from random import Random

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.compact_windows import build_compact_windows, rehash, sliding_jaccard
from barloom.llm.substring_dedup import find_repeated_passages, remove_repeated_passages
from tests.llm.support import (
    make_documents_df,
    are_conflicting_columns_preserved,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    generate_words,
)


def reference_cartesian_tree(values, left, right, min_length):
    if right - left + 1 >= min_length:
        pivot = min(range(left, right + 1), key=values.__getitem__)
        yield left, pivot, right
        yield from reference_cartesian_tree(values, left, pivot - 1, min_length)
        yield from reference_cartesian_tree(values, pivot + 1, right, min_length)


def reference_duplicate_words(texts, min_similarity):
    """Return (text index, word index) for each word in a near-duplicate 50-word span.

    A span is a near-duplicate if its Jaccard similarity to any span of an earlier text is at
    least ``min_similarity``.
    """
    spans_by_shingle = defaultdict(set)
    duplicates = set()
    for doc_id, text in enumerate(texts):
        shingles = [hash(tuple(text[i : i + 5])) for i in range(len(text) - 4)]
        spans = [frozenset(shingles[i : i + 46]) for i in range(len(text) - 49)]
        for i, span in enumerate(spans):
            candidates = set().union(*(spans_by_shingle[shingle] for shingle in span))
            if any(
                len(span & other) / len(span | other) >= min_similarity
                for other in candidates
            ):
                duplicates.update((doc_id, pos) for pos in range(i, i + 50))
        for span in spans:
            for shingle in span:
                spans_by_shingle[shingle].add(span)
    return duplicates


def find_duplicate_words(spark, texts):
    passages = find_repeated_passages(
        make_documents_df(spark, map(" ".join, texts))
    ).collect()
    assert all(p.similarity >= 0.8 and p.source_doc_id < p.doc_id for p in passages)
    return {(p.doc_id, pos) for p in passages for pos in range(p.start, p.end)}


def test_compact_windows_match_cartesian_tree_nodes_meeting_min_length():
    sizes = np.array([0, 300, 6, 7, 0, 90, 3])
    hashes = rehash(
        np.random.default_rng(0).integers(0, 2**63, sizes.sum(), np.uint64), 0
    )
    windows = build_compact_windows(hashes, sizes, 7)
    expected = [
        (text_index, *node)
        for text_index, text_hashes in enumerate(
            np.split(hashes, np.cumsum(sizes)[:-1])
        )
        for node in reference_cartesian_tree(text_hashes, 0, len(text_hashes) - 1, 7)
    ]
    assert sorted(
        zip(windows.text, windows.left, windows.pivot, windows.right)
    ) == sorted(expected)


def test_each_span_maps_to_one_window_with_its_min_hash_when_hashes_tie():
    hashes = rehash(np.random.default_rng(1).integers(0, 4, 500, np.uint64), 3)
    windows = build_compact_windows(hashes, np.array([500]), 20)
    assert len(windows.pivot) < 100
    for start in range(481):
        covers_span = (windows.left <= start) & (start <= windows.pivot)
        covers_span &= (windows.pivot <= start + 19) & (start + 19 <= windows.right)
        assert windows.min_hash[covers_span].tolist() == [
            hashes[start : start + 20].min()
        ]


def test_sliding_jaccard_is_exact():
    a, b = np.random.default_rng(2).integers(0, 12, (2, 80), np.uint64)
    pairs = [(set(a[i : i + 9]), set(b[i : i + 9])) for i in range(72)]
    assert sliding_jaccard(a, b, 9) == pytest.approx(
        [len(x & y) / len(x | y) for x, y in pairs]
    )


def test_near_duplicate_precision_and_recall_against_brute_force(spark):
    rng = Random(3)
    passages = [generate_words(rng, rng.randint(30, 140)) for _ in range(12)]
    texts = []
    for _ in range(50):
        variant = list(rng.choice(passages))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 1)] = generate_words(
                rng, rng.randint(0, 1)
            )
        texts.append(
            generate_words(rng, rng.randint(0, 30))
            + variant
            + generate_words(rng, rng.randint(0, 30))
        )
    actual = find_duplicate_words(spark, texts)
    near_duplicates = reference_duplicate_words(texts, 0.8)
    assert reference_duplicate_words(texts, 1) < actual <= near_duplicates
    passage_words = {word for passage in passages for word in passage}
    expected = {
        (doc_id, pos)
        for doc_id, pos in near_duplicates
        if texts[doc_id][pos] in passage_words
    }
    assert len(actual & expected) >= 0.97 * len(expected)


def test_finds_exact_duplicate_despite_earlier_partial_matches(spark):
    rng = Random(4)
    passage = generate_words(rng, 50)
    texts = [generate_words(rng, 2) + passage[i : i + 20] * 3 for i in range(0, 31, 10)]
    assert find_duplicate_words(spark, [*texts, passage, passage]) == {
        (5, pos) for pos in range(50)
    }


def test_finds_near_duplicates_despite_earlier_partial_matches(spark):
    rng = Random(6)
    partial_matches, copies = [], []
    for edit_pos in (0, 7, 25, 41, 49):
        passage = generate_words(rng, 50)
        partial_matches += [
            generate_words(rng, 2) + passage[i : i + 20] * 3 for i in range(0, 31, 10)
        ]
        copies += [passage, [*passage[:edit_pos], "changed", *passage[edit_pos + 1 :]]]
    texts = partial_matches + copies
    near_duplicates = reference_duplicate_words(texts, 0.8)
    boundary_edits = {(len(partial_matches) + 1, 0), (len(texts) - 1, 49)}
    assert len(near_duplicates) == 250
    assert find_duplicate_words(spark, texts) == near_duplicates - boundary_edits


def test_near_duplicates_built_from_common_lines_match_brute_force(spark):
    rng = Random(7)
    lines = [generate_words(rng, 10) for _ in range(6)]
    texts = [(a + b) * 3 for a in lines for b in lines if a != b]
    pages = [sum(rng.sample(lines, 5), []) for _ in range(150)]
    texts += pages + [
        [*page[:25], f"own{n}", *page[26:]] for n, page in enumerate(pages)
    ]
    actual = find_duplicate_words(spark, texts)
    expected = reference_duplicate_words(texts, 0.8)
    copy_ids = range(len(texts) - len(pages), len(texts))
    assert {(doc_id, pos) for doc_id in copy_ids for pos in range(50)} <= actual
    assert actual == expected


def test_substring_dedup_query_removes_exact_duplicates_and_preserves_unique_documents(
    spark, data_dir
):
    rows_by_doc_id = {
        row.doc_id: row for row in queries.substring_dedup(spark, data_dir).collect()
    }
    first_doc_by_ngram = {}
    for doc in sorted(
        read_table_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        row, words = rows_by_doc_id[doc["doc_id"]], doc["text"].encode().lower().split()
        duplicate_positions = {
            size: {
                pos
                for i in range(len(words) - size + 1)
                if first_doc_by_ngram.setdefault(
                    hash(tuple(words[i : i + size])), row.doc_id
                )
                < row.doc_id
                for pos in range(i, i + size)
            }
            for size in (10, 50)
        }
        assert (
            row.n_words_removed
            == len(words) - len(row.text.encode().split())
            >= len(duplicate_positions[50])
        )
        assert duplicate_positions[10] or row.text == doc["text"]
        assert all(
            rows_by_doc_id[source_id].shares_passage for source_id in row.source_doc_ids
        )


def test_handles_edge_case_rows_and_high_frequency_passage(spark):
    rng = Random(5)
    long_text = generate_text(rng, 30_000)
    common_passage = generate_text(rng, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, f" a\n{long_text.upper()}\tb"),
        (None, long_text),
    ]
    rows += [
        (5, "x " * 100),
        (6, "x " * 900),
        *((n, f"own{n} {common_passage}") for n in range(10, 1500)),
    ]
    deduplicated_rows = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert are_conflicting_columns_preserved(deduplicated_rows)
    assert sorted(
        (row.doc_id or 0, row.text, row.source_doc_ids) for row in deduplicated_rows
    ) == [
        *[
            (0, long_text, []),
            (1, None, []),
            (2, "", []),
            (3, long_text, []),
            (3, long_text, []),
        ],
        *[
            (4, " a\nb", [3]),
            (5, "x " * 100, []),
            (6, "", [5]),
            (10, f"own10 {common_passage}", []),
        ],
        *((n, f"own{n} ", [10]) for n in range(11, 1500)),
    ]
