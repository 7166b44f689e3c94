from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col

from barloom.llm import queries
from barloom.llm.packing import (
    BATCH_TOKENS,
    build_padded_batches,
    optimal_bucket_lengths,
    plan_batches,
)
from barloom.llm.tokens import CHUNK_CHARS, Tokenizer
from tests.llm.support import make_documents_df, generate_text, with_conflicting_columns
from tests.support import rows_of


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def padded_size(histogram, bucket_lengths):
    return sum(
        n * min(length for length in bucket_lengths if length >= size)
        for size, n in histogram.items()
    )


def test_bucket_lengths_minimize_padding():
    rng = Random(0)
    for _ in range(300):
        histogram = {
            size: rng.choice([1, 2, 50]) for size in rng.sample(range(1, 40), 9)
        }
        n_buckets = rng.randint(1, 11)
        *shorter_lengths, max_length = sorted(histogram)
        candidates = (
            (*subset, max_length)
            for subset in combinations(shorter_lengths, min(n_buckets, 9) - 1)
        )
        result = optimal_bucket_lengths(histogram, n_buckets)
        assert len(result) <= n_buckets and result == sorted(set(result))
        assert padded_size(histogram, result) == min(
            padded_size(histogram, c) for c in candidates
        )
    assert optimal_bucket_lengths({}, 4) == []


def test_query_fills_batches_up_to_token_budget(spark, data_dir):
    rows = queries.packing(spark, data_dir).collect()
    histogram = Counter(row.n_tokens for row in rows)
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id, row.bucket_length].append(row.slot)
    assert len({row.doc_id for row in rows}) == 1000
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    free_slots = [
        (length, BATCH_TOKENS // length - len(slots))
        for (_, length), slots in batches.items()
    ]
    assert min(n_free for _, n_free in free_slots) >= 0
    assert max(Counter(length for length, n_free in free_slots if n_free).values()) == 1
    optimal_size = padded_size(histogram, optimal_bucket_lengths(histogram, 16))
    assert sum(row.bucket_length for row in rows) == optimal_size


def test_edge_case_rows_are_packed_losslessly_regardless_of_partitioning(
    spark, tokenizer
):
    long_text = generate_text(Random(1), 400)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (None, "no id"),
        (4, "<|endoftext|> é"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    plan = plan_batches(docs, tokenizer, max_length=64, n_buckets=3, batch_tokens=256)
    assert rows_of(plan) == rows_of(
        plan_batches(docs.repartition(5), tokenizer, 64, 3, 256)
    )
    encoded = [row[0] for row in docs.select(tokenizer.ids(col("text"))).collect()]
    assert encoded.count([tokenizer.end_of_text]) == 2
    batches = build_padded_batches(docs, plan, tokenizer).collect()
    assert all(len({len(ids) for ids in batch.input_ids}) == 1 for batch in batches)
    packed = [
        ids[:size]
        for batch in batches
        for ids, size in zip(batch.input_ids, batch.lengths)
    ]
    assert sorted(packed) == sorted(
        ids[i : i + 64] for ids in encoded for i in range(0, len(ids), 64)
    )


def test_each_duplicate_row_gets_its_own_slot(spark, tokenizer):
    docs = make_documents_df(
        spark, [(None, "the same page")] * 3_000 + [(1, "another page")]
    )
    plan = plan_batches(docs, tokenizer, max_length=8, n_buckets=1, batch_tokens=64)
    batches = build_padded_batches(docs, plan, tokenizer).collect()
    sequence_counts = Counter(
        tuple(ids) for batch in batches for ids in batch.input_ids
    )
    assert sorted(sequence_counts.values()) == [1, 3_000]
    assert build_padded_batches(docs, plan.limit(0), tokenizer).isEmpty()


def test_token_count_does_not_truncate_long_texts(spark, tokenizer):
    docs = make_documents_df(
        spark, [" word" * CHUNK_CHARS, " " * (11 * CHUNK_CHARS) + "x"]
    )
    [(_, n_word_tokens), (_, n_space_tokens)] = rows_of(
        docs.select("doc_id", tokenizer.count(col("text")))
    )
    assert n_word_tokens == CHUNK_CHARS + 1
    assert n_space_tokens > CHUNK_CHARS
