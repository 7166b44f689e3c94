import re
from random import Random

import numpy as np
import pytest
import xxhash

from barloom.llm import queries
from barloom.llm.bit_slices import find_bucket_roots
from barloom.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    label_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    make_documents_df,
    are_conflicting_columns_preserved,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import (
    make_df,
    reference_connected_components,
    get_query_plan,
    rows_of,
    settings,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(s).encode(), seed=42).intdigest():064b}"
        for s in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def generate_clustered_fingerprints(rng, count):
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "one TWO", "É é\xa0x y z", "a b c d", "a\x1cb c " * 9]
)
def test_simhash_matches_reference(text):
    assert compute_simhash(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_components_match_popcount_reference(radius):
    fingerprints = generate_clustered_fingerprints(Random(radius), 330)[:300]
    sizes = np.array([1, 63, 2, 130, 104])
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)

    def is_linked(a, b):
        return (
            bucket_ids[a] == bucket_ids[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        )

    roots = find_bucket_roots(np.array(fingerprints, np.uint64), sizes, radius)
    assert dict(enumerate(roots)) == reference_connected_components(
        range(300), is_linked
    )


def test_splitting_large_buckets_preserves_connected_components(spark):
    fingerprints = (
        np.array(generate_clustered_fingerprints(Random(3), 400), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = {
        frozenset(edge)
        for edge in link_fingerprints(fingerprints_df, 2, max_bucket=12).collect()
    }
    expected = reference_connected_components(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2
    )
    assert (
        reference_connected_components(
            fingerprints, lambda a, b: frozenset((a, b)) in edges
        )
        == expected
    )


def test_simhash_groups_query_matches_brute_force(spark, small_data_dir):
    rows = read_table_rows(small_data_dir, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    component_ids = reference_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert len(set(component_ids.values())) < len(component_ids)
    assert rows_of(queries.simhash_groups(spark, small_data_dir)) == expected


def test_handles_null_blank_long_and_duplicate_documents(spark):
    long_text = generate_text(Random(0), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text),
        (4, long_text),
        (5, long_text + " x"),
        (None, "a b c"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    labelled_df = label_near_duplicates(docs_df)
    assert rows_of(labelled_df, "doc_id", "component_id") == [
        (None, None),
        *((doc_id, 1) for doc_id in (1, 2, 3)),
        *((doc_id, 4) for doc_id in (4, 4, 5)),
    ]
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [0, 1, 4]
    assert are_conflicting_columns_preserved(deduplicated_rows)


def test_drop_near_duplicates_does_not_shuffle_after_join(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            drop_near_duplicates(make_documents_df(spark, ["a", "b", "a"]))
        )
    assert (
        "SortMergeJoin" in plan and "Exchange" not in plan.partition("SortMergeJoin")[0]
    )
