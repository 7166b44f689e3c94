"""Skew-tolerant deduplication, joins and row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from barloom.sources.scratch import settle, stage

# A key with more rows than this is treated as a hot key.
HOT_KEY_THRESHOLD = 100_000
MAX_HOT_KEYS = 10_000
# A group lookup broadcasts only one row per group, so a much lower threshold is worthwhile.
BROADCAST_GROUP_ROWS = 1_000

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


def first_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in column ``name``.

    Spark plans this as a partial group limit: for ``n`` up to 1,000, every map task shuffles only
    its own first ``n`` rows per key, so no single task receives all rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= n)


def earliest(df: DataFrame, keys: Sequence[str], *order: Column | str) -> DataFrame:
    """Return the first row per key by ``order``, reduced map-side like ``first_n_per_key``.

    Tied rows must be exact duplicates. On wide rows this takes half the time of a ``min_by``
    aggregate.
    """
    return first_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the last row per key by ``order``, with nulls sorting lowest; see ``earliest``."""
    return earliest(df, keys, *map(desc, order))


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (regular-key rows, hot-key rows); a hot key has over ``hot_rows`` rows."""
    with_salt_counts = _with_salts(df, keys, _hot_keys(df, keys, hot_rows))
    is_hot = col("_salts").isNotNull()
    return with_salt_counts.filter(~is_hot).select(df.columns), with_salt_counts.filter(
        is_hot
    ).select(df.columns)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    sized_by: DataFrame | None = None,
    rows_per_salt: int = HOT_KEY_THRESHOLD,
    weight: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    Each key gets one salt per ``rows_per_salt`` fact rows. Fact rows are assigned a salt by hashing
    ``spread_by``, and lookup rows are replicated once per salt, so regular keys are not replicated.
    If given, ``sized_by`` is used to count rows per key. It is either a cheaper superset of
    ``facts`` or a table with pre-aggregated counts in column ``weight``.
    """
    hot_keys = _hot_keys(
        facts if sized_by is None else sized_by, keys, rows_per_salt, weight
    )
    num_salts = coalesce("_salts", lit(1))
    fact_salt = pmod(xxhash64(*spread_by), num_salts)
    lookup_salt = explode(sequence(lit(0), num_salts - 1))
    salted_facts = _with_salts(facts, keys, hot_keys).withColumn("_salt", fact_salt)
    salted_lookup = _with_salts(lookup, keys, hot_keys).withColumn("_salt", lookup_salt)
    joined = salted_facts.join(salted_lookup, ["_key", "_salt", *keys], how).drop(
        "_key", "_salt", "_salts"
    )
    return joined.select(*dict.fromkeys([*facts.columns, *joined.columns]))


def null_safe_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null join keys match each other.

    Spark reshuffles both sides for null-safe keys, even if ``lookup`` was just aggregated by them.
    This plan shape lets adaptive query execution split a skewed partition.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return facts.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_group_lookup(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add the matching group's non-key columns as the struct ``name``, or null if none matches.

    ``groups`` is a table materialized by ``settle``, with one row per key and that key's row count
    in ``n_rows``. The largest groups, at most ``MAX_HOT_KEYS``, are broadcast. Their rows are then
    distributed by a full-row hash so that they don't skew the join for the remaining groups.
    """
    group_struct = struct(*(column for column in groups.columns if column not in keys))
    hot_groups = groups.filter(col("n_rows") > BROADCAST_GROUP_ROWS).orderBy(
        desc("n_rows"), *keys
    )
    hot_groups = broadcast(
        hot_groups.limit(MAX_HOT_KEYS).select(*keys, group_struct.alias("_hot"))
    )
    aliases = [f"_group_{key}" for key in keys]
    group_lookup = groups.select(*keys, group_struct).toDF(*aliases, "_cold")
    join_hash = when(isnull("_hot"), xxhash64(*keys)).otherwise(xxhash64(*df.columns))
    conditions = [
        join_hash == xxhash64(*aliases),
        *(col(a) == col(b) for a, b in zip(keys, aliases)),
    ]
    joined = df.join(hot_groups, list(keys), "left").join(
        group_lookup, conditions, "left"
    )
    return joined.select(*df.columns, coalesce("_hot", "_cold").alias(name))


def link_duplicates_to_earliest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return rows with duplicate keys, adding the key's minimum ``order`` as struct ``earliest``.

    This links a group of any size to one member without a pairwise self-join. ``df`` is read twice.
    """
    groups = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), F.min(struct(*order)).alias("least")
    )
    joined = join_group_lookup(
        df, settle(groups.filter("n_rows > 1")), keys, "earliest"
    )
    return joined.filter(isnotnull("earliest")).withColumn(
        "earliest", col("earliest.least")
    )


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, 1-based ``position`` without moving all rows to a single partition.

    The rows are globally sorted and staged. A row's position is its offset within its partition
    plus the sizes of the preceding partitions; only one count per partition is collected.
    """
    staged = stage(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", ROW_OFFSET_BITS).cast("int")
    sizes = dict(staged.groupBy(partition_id).count().collect())
    start_positions = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_start = get(
        from_json(lit(str(list(start_positions))), "array<bigint>"), partition_id
    )
    row_offset = col("_place").bitwiseAND(2**ROW_OFFSET_BITS - 1)
    return staged.withColumn("position", partition_start + row_offset).drop("_place")


def group_medians(numbered: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of ``column`` per key for groups of any size, ignoring nulls.

    ``numbered`` must come from ``with_global_row_number``, ordered by the keys and then ``column``,
    so a group's middle rows can be found by position. Spark's built-in ``median`` holds an entire
    group in one task.
    """
    non_null = numbered.filter(col(column).isNotNull())
    bounds_sum = (F.min("position") + F.max("position")).alias("ends")
    middle_positions = array(shiftright("ends", 1), shiftright(col("ends") + 1, 1))
    midpoints = (
        non_null.groupBy(*keys)
        .agg(bounds_sum)
        .select(explode(middle_positions).alias("position"))
    )
    return (
        non_null.join(midpoints, "position", "semi")
        .groupBy(*keys)
        .agg(avg(column).alias("median"))
    )


def _hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int, weight: str | None = None
) -> DataFrame:
    """Return the hash of each hot key and the number of salts it needs.

    Keeping only the ``MAX_HOT_KEYS`` largest bounds the broadcast size. Any other key holds less
    than ``1 / MAX_HOT_KEYS`` of the rows and is left unsalted, which does not affect results.
    """
    num_salts = ceil((F.sum(weight) if weight else count("*")) / rows_per_salt).alias(
        "_salts"
    )
    salt_counts = (
        df.groupBy(xxhash64(*keys).alias("_key")).agg(num_salts).filter("_salts > 1")
    )
    return broadcast(salt_counts.orderBy(desc("_salts"), "_key").limit(MAX_HOT_KEYS))


def _with_salts(df: DataFrame, keys: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    return df.withColumn("_key", xxhash64(*keys)).join(hot_keys, "_key", "left")
