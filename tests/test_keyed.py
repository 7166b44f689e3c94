"""Tests that the skew-handling helpers return the same rows as the plain operations they replace."""

import random
import statistics
from random import Random

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from barloom.operators import keyed
from barloom.operators.components import connected_components
from barloom.operators.keyed import join_group_lookup
from barloom.sources.scratch import settle
from tests.support import (
    make_df,
    reference_connected_components,
    get_query_plan,
    rows_of,
    settings,
)

MANY_PARTITIONS_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half of the rows have key 0 and some keys are null."""
    key = when(col("id") < 3000, 0).when(col("id") > 3010, col("id") % 300)
    return spark.range(6000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        "key bigint, name string",
        [(0, "hot"), (5, "a"), (5, "b"), (None, "null")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    salted_df = keyed.salted_join(facts, lookup, ["key"], how, ["id"], rows_per_salt=7)
    assert rows_of(salted_df) == rows_of(
        facts.join(lookup, "key", how), *salted_df.columns
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, facts, lookup):
    with settings(spark, MANY_PARTITIONS_CONFIG):
        joined_df = keyed.salted_join(
            facts, lookup, ["key"], "left", ["id"], rows_per_salt=50
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salted_join_includes_keys_beyond_hot_key_limit(facts, lookup, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_HOT_KEYS", 1)
    salted_df = keyed.salted_join(
        facts, lookup, ["key"], "inner", ["id"], rows_per_salt=2
    )
    assert rows_of(salted_df) == rows_of(facts.join(lookup, "key"), *salted_df.columns)


def test_null_safe_join_matches_nulls_and_supports_aqe_skew_join(spark, facts, lookup):
    skew_join_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }
    with settings(spark, MANY_PARTITIONS_CONFIG | skew_join_config):
        joined_df = keyed.null_safe_join(
            facts, lookup.groupBy("key").count(), ["key"], "inner"
        )
        assert {row.key for row in joined_df.collect()} == {0, 5, None}
        assert "skew=true" in get_query_plan(joined_df)


def test_split_hot_keys_keeps_every_row_exactly_once(facts):
    regular_df, hot_df = keyed.split_hot_keys(facts, ["key"], hot_rows=100)
    assert rows_of(hot_df.select("key").distinct()) == [(0,)]
    assert rows_of(regular_df.union(hot_df)) == rows_of(facts)


def test_latest_per_key_keeps_null_values_and_ranks_null_sort_keys_last(spark):
    rows = [
        ("a", None, 1.0),
        ("a", 1, 2.0),
        ("a", 2, None),
        ("a", 2, None),
        ("b", None, 3.0),
    ]
    latest_df = keyed.latest_per_key(
        make_df(spark, "key string, at int, value double", rows), ["key"], "at"
    )
    assert rows_of(latest_df) == [("a", 2, None), ("b", None, 3.0)]


def test_global_row_numbers_and_medians_are_correct_across_partitions(spark):
    rng = random.Random(0)
    groups = {
        size: [float(rng.randrange(40)) for _ in range(size)]
        for size in (1, 2, 3, 500, 501)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows += [(2, None), (9, None)]
    with settings(spark, MANY_PARTITIONS_CONFIG):
        numbered_df = keyed.with_global_row_number(
            make_df(spark, "key int, value double", rows), ["key", "value"]
        )
    assert len(numbered_df.inputFiles()) > 1
    assert [row[-1] for row in rows_of(numbered_df)] == list(range(1, len(rows) + 1))
    medians = dict(keyed.group_medians(numbered_df, ["key"], "value").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_join_group_lookup_distributes_hot_key_and_matches_its_group(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    skewed_df = spark.range(30_000).withColumn("key", key)
    counts_df = settle(
        skewed_df.where("key != 7").groupBy("key").agg(count("*").alias("n_rows"))
    )
    shuffle_join_config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_config):
        joined_df = join_group_lookup(
            skewed_df, counts_df, ["key"], "group"
        ).withColumn("task", spark_partition_id())
        joined_df = joined_df.select("key", "group.n_rows", "task").toPandas()
    assert len(joined_df) == 30_000
    assert set(joined_df.n_rows[joined_df.key == -1]) == {10_000}
    assert joined_df.n_rows.isna().tolist() == (joined_df.key == 7).tolist()
    assert joined_df.task.value_counts().max() < 5_000


def test_connected_components_match_reference_on_chain_star_and_random_edges(spark):
    rng = Random(1)
    chain = rng.sample(range(-30, 30), 60)
    edges = {*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 140))}
    edges |= {tuple(rng.sample(range(200, 300), 2)) for _ in range(60)}
    nodes = {node for edge in edges for node in edge}
    expected = reference_connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    components_df = connected_components(
        make_df(spark, "a long, b long", [*edges, (900, 900), (901, None)])
    )
    assert dict(components_df.collect()) == expected
