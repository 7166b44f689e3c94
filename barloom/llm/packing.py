"""Build training batches that minimize padding for a given number of length buckets.

Each sequence is padded to the length of its bucket. Bucket lengths are chosen by dynamic
programming over the length histogram, which has at most ``max_length`` rows. Within a bucket,
sequences are shuffled by hash, numbered by a distributed sort and batched under a token budget.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from barloom.llm.expressions import nested_literal
from barloom.llm.frames import ROW_KEY, row_key_columns
from barloom.llm.tokens import Tokenizer
from barloom.operators.keyed import (
    earliest,
    null_safe_join,
    with_global_row_number,
    salted_join,
)
from barloom.sources.scratch import settle

MAX_LENGTH = 4_096
N_BUCKETS = 16
BATCH_TOKENS = 65_536

_BUCKETS_SCHEMA = (
    "array<struct<length: long, batch_size: long, first_row: long, first_batch: long>>"
)


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Split documents into sequences and assign each a batch and slot, one row per sequence.

    Columns: ``doc_id``, ``text_key``, ``token_start``, ``n_tokens``, ``bucket_length``,
    ``batch_id`` and ``slot``. A text over ``max_length`` tokens is split rather than truncated,
    and a null or empty text yields only the end-of-text token. Every row is packed, including
    duplicates and null ids. A batch holds at most ``batch_tokens`` tokens including padding, and
    only the last batch of a bucket can be partial. Empty input returns an empty DataFrame.
    """
    if n_buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "n_buckets must be positive, and max_length from 1 to batch_tokens"
        )
    token_counts = settle(
        docs.select(*row_key_columns(), tokenizer.count(col("text")).alias("total"))
    )
    starts = sequence(lit(0), col("total") - 1, lit(max_length))
    length = least(col("total") - col("token_start"), lit(max_length))
    sequences = token_counts.withColumn("token_start", explode(starts)).select(
        *ROW_KEY, "token_start", length.alias("n_tokens")
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    lengths = optimal_bucket_lengths(histogram, n_buckets)
    smaller_buckets = F.filter(
        nested_literal(lengths, "array<long>"), lambda x: x < col("n_tokens")
    )
    bucketed = sequences.withColumn("bucket", size(smaller_buckets))
    numbered = with_global_row_number(
        bucketed, ["bucket", xxhash64(*sequences.columns), *sequences.columns]
    )
    bucket = get(
        nested_literal(
            _build_bucket_layout(histogram, lengths, batch_tokens), _BUCKETS_SCHEMA
        ),
        col("bucket"),
    )
    row_offset = col("position") - bucket["first_row"]
    batch_id = bucket["first_batch"] + call_function(
        "div", row_offset, bucket["batch_size"]
    )
    return numbered.select(
        *sequences.columns,
        bucket["length"].alias("bucket_length"),
        batch_id.alias("batch_id"),
        (row_offset % bucket["batch_size"]).alias("slot"),
    )


def build_padded_batches(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build ``batch_id``, unpadded ``lengths`` and padded ``input_ids`` from ``plan_batches``.

    Sequences are padded with the end-of-text token. Duplicate rows are tokenized once but each
    fills its own slot; a salted join spreads heavily duplicated sequences across tasks to avoid
    skew. An empty plan returns an empty DataFrame.
    """
    token_range = struct("token_start", "n_tokens")
    token_ranges = plan.groupBy(*ROW_KEY).agg(collect_set(token_range).alias("cuts"))
    texts = earliest(docs.select(*row_key_columns(), "text"), ROW_KEY, "text_key")
    encoded = null_safe_join(texts, token_ranges, ROW_KEY, "inner").select(
        *ROW_KEY, "cuts", tokenizer.ids(col("text")).alias("ids")
    )

    def slice_sequence(span: Column) -> Column:
        ids = F.slice(
            "ids", span["token_start"].cast("int") + 1, span["n_tokens"].cast("int")
        )
        return struct(_sequence_key(span["token_start"]), ids.alias("ids"))

    sequences = encoded.select(inline(transform("cuts", slice_sequence)))
    slots = plan.select(
        _sequence_key(col("token_start")), "bucket_length", "batch_id", "slot"
    )
    joined = salted_join(
        slots, sequences, ["sequence"], "inner", spread_by=["batch_id", "slot"]
    )
    length = size("ids")
    pad_length = col("bucket_length").cast("int") - length
    padded = concat("ids", array_repeat(lit(tokenizer.end_of_text), pad_length))
    row = struct("slot", length.alias("length"), padded.alias("ids"))
    rows = joined.select("batch_id", row.alias("row"))
    batches = rows.groupBy("batch_id").agg(
        sort_array(collect_list("row")).alias("rows")
    )
    return batches.select(
        "batch_id",
        col("rows.length").alias("lengths"),
        col("rows.ids").alias("input_ids"),
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket lengths that minimize total padding.

    ``cost[j]`` is the minimum padded size of the sequences with the ``j`` shortest lengths. With
    one more bucket it is the minimum over ``i`` of
    ``cost[i] + lengths[j] * (cum_counts[j] - cum_counts[i])``. Each ``i`` defines a line in
    ``lengths[j]``, so the convex hull trick computes each DP layer in linear time.
    """
    lengths = [0, *sorted(histogram)]
    cum_counts = list(accumulate(histogram.get(length, 0) for length in lengths))
    cost = [length * count for length, count in zip(lengths, cum_counts)]
    layers = [[0] * len(lengths)]
    for _ in range(min(n_buckets, len(histogram)) - 1):
        cost, backpointers = _add_bucket(cost, lengths, cum_counts)
        layers.append(backpointers)
    bucket_lengths, index = [], len(histogram)
    for backpointers in reversed(layers):
        if index:
            bucket_lengths.append(lengths[index])
            index = backpointers[index]
    return bucket_lengths[::-1]


def _add_bucket(
    cost: Sequence[int], lengths: Sequence[int], cum_counts: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the costs with one more bucket, and backpointers to the previous bucket boundary."""

    def split_cost(i: int, j: int) -> int:
        return cost[i] + lengths[j] * (cum_counts[j] - cum_counts[i])

    def is_dominated(a: int, b: int, c: int) -> bool:
        delta_ab = cost[b] - cost[a]
        delta_bc = cost[c] - cost[b]
        return delta_ab * (cum_counts[c] - cum_counts[b]) >= delta_bc * (
            cum_counts[b] - cum_counts[a]
        )

    new_cost = [0]
    backpointers = [0]
    hull = deque([0])
    for j in range(1, len(lengths)):
        while len(hull) > 1 and split_cost(hull[1], j) <= split_cost(hull[0], j):
            hull.popleft()
        new_cost.append(split_cost(hull[0], j))
        backpointers.append(hull[0])
        while len(hull) > 1 and is_dominated(hull[-2], hull[-1], j):
            hull.pop()
        hull.append(j)
    return new_cost, backpointers


def _sequence_key(token_start: Column) -> Column:
    """Build the join key for a sequence. Using a struct makes null ids compare equal."""
    return struct(*ROW_KEY, token_start.alias("token_start")).alias("sequence")


def _build_bucket_layout(
    histogram: Mapping[int, int], lengths: Sequence[int], batch_tokens: int
) -> list[dict]:
    """Return the length, batch size, first row number and first batch id of each bucket."""
    counts = [0] * len(lengths)
    for length, count in histogram.items():
        counts[bisect_left(lengths, length)] += count
    layout, first_row, first_batch = [], 1, 0
    for length, count in zip(lengths, counts):
        batch_size = batch_tokens // length
        layout.append(
            dict(
                length=length,
                batch_size=batch_size,
                first_row=first_row,
                first_batch=first_batch,
            )
        )
        first_row = first_row + count
        first_batch = first_batch + -(-count // batch_size)
    return layout
