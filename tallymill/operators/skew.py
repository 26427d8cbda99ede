"""Joins and aggregations that stay parallel when keys are heavily skewed."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallymill.session import get_shuffle_partitions

# Fraction of rows sampled for hot key detection, and the sample count that a hot key must exceed.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# A fact table this many times the size of its dimension has about a hundred rows per key.
PREAGGREGATION_SIZE_RATIO = 50

# Maximum number of rows that one chunk of a range explodes into.
RANGE_CHUNK_SIZE = 10_000

# Minimum input size that justifies a separate task.
MIN_BYTES_PER_TASK = 64 * 1024

# Target size per task for operations that hold their rows in memory.
MEMORY_BYTES_PER_TASK = 128 * 1024 * 1024

# Approximate ratio of in-memory aggregation state (per key and dashboard cell) to the input's size on disk.
AGGREGATION_EXPANSION_FACTOR = 200


def build_hot_key_predicate(
    df: DataFrame, key: Sequence[str], num_partitions: int = 0
) -> Column | None:
    """Build a predicate matching keys that would each fill over half a partition, or return None if there are none.

    Key frequencies are estimated from a sample. They only affect partitioning, so a bad estimate can
    cost time but never changes a result. At most two hashes per partition are collected, since no more
    keys can exceed the threshold. Pass ``num_partitions`` for a shuffle with more partitions than the default.
    """
    max_hot_keys = 2 * max(num_partitions, get_shuffle_partitions(df.sparkSession))
    key_hash = xxhash64(*key)
    counts = (
        df.select(key_hash.alias("key_hash"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
    )
    top_counts = dict(counts.orderBy(desc("count")).limit(max_hot_keys + 1).collect())
    threshold = max(top_counts.pop(None, 0) / max_hot_keys, MIN_SAMPLED_ROWS)
    hot_hashes = [value for value, count in top_counts.items() if count > threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def build_preaggregation_predicate(
    facts: DataFrame, dimension: DataFrame, key: str, num_partitions: int
) -> Column:
    """Build a predicate matching the facts to pre-aggregate before shuffling by key into ``num_partitions``.

    Pre-aggregation needs an extra shuffle, which only pays off for keys with many rows: hot keys, or all
    keys if the fact table is much larger than its dimension. The predicate is never null.
    """
    if _estimate_size_bytes(facts) > PREAGGREGATION_SIZE_RATIO * _estimate_size_bytes(
        dimension
    ):
        return lit(True)
    is_hot = build_hot_key_predicate(facts, [key], num_partitions)
    return lit(False) if is_hot is None else is_hot


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before a fan-out step, unless the input is already large enough to use all cores."""
    spark = df.sparkSession
    size_bytes = _estimate_size_bytes(df)
    cores = spark.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1
        and size_bytes < cores * spark._jconf.filesMaxPartitionBytes()
        else df
    )


def estimate_num_partitions(df: DataFrame, expansion_factor: int) -> int:
    """Estimate the partition count for a step that holds ``expansion_factor`` times its source tables' size in memory.

    Spark uses a fixed shuffle partition count and coalesces partitions by compressed size, regardless of their
    size in memory. Leaf node sizes are used because Spark estimates a join's size as the product of its inputs.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    ]
    known_sizes = [size for size in sizes if size < spark._jconf.defaultSizeInBytes()]
    min_partitions = get_shuffle_partitions(spark)
    if len(known_sizes) == len(sizes):
        min_partitions = min(min_partitions, spark.sparkContext.defaultParallelism)
    return max(
        min_partitions,
        math.ceil(sum(known_sizes) * expansion_factor / MEMORY_BYTES_PER_TASK),
    )


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key.

    If a side is small enough, Spark is left to broadcast it. Otherwise hot keys are salted across all
    partitions and only their lookup rows are replicated. Adaptive execution cannot be relied on
    for this: it does not split a skewed join whose other side comes directly from an aggregation.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``probe`` is an optional cheaper
    DataFrame with the same hot keys, sampled instead of ``df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup.dtypes)
    if any(df_types[name] != lookup_types[name] for name in key):
        raise TypeError(
            f"{', '.join(key)} must have one type on both sides, or equal keys would hash differently"
        )
    if fits_broadcast(lookup) or (how == "inner" and fits_broadcast(df)):
        is_hot = None
    else:
        is_hot = build_hot_key_predicate(df if probe is None else probe, key)
    if is_hot is None:
        return equi_join(df, lookup, key, how, match_nulls)

    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Hashing the partition id spreads exact duplicates. Unlike a random salt, it is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), lit(num_partitions))
    salted = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn(
        "_salt",
        explode(sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0))),
    )
    return equi_join(salted, replicated, [*key, "_salt"], how, match_nulls).drop(
        "_salt"
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on ``key``, keeping the left side's key columns. ``match_nulls`` enables null-safe equality."""
    if not match_nulls:
        return left.join(right, list(key), how)
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def aggregate_with_single_shuffle(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, a chain of aggregations that all group by ``key``, with a single shuffle.

    Once the input is partitioned by ``key``, these aggregations need no further shuffle. Hot keys skip
    the repartition so that their rows are pre-aggregated and shuffled on the full grouping keys.
    Each task holds all of its groups in memory at once, so the partition count scales with the input size.
    """
    num_partitions = estimate_num_partitions(df, AGGREGATION_EXPANSION_FACTOR)
    is_hot = build_hot_key_predicate(df, [key], num_partitions)
    if is_hot is None:
        return aggregate(df.repartition(num_partitions, key))
    return aggregate(df.filter(~is_hot).repartition(num_partitions, key)).unionByName(
        aggregate(df.filter(is_hot))
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive, stored in ``output_col``.

    Long ranges are split into chunks, which are distributed across partitions before being exploded.
    """
    chunks = df.filter(start <= end).withColumn(
        "_chunk",
        explode(sequence(start.cast("long"), end.cast("long"), lit(RANGE_CHUNK_SIZE))),
    )
    chunk_values = sequence(
        col("_chunk"), least(col("_chunk") + (RANGE_CHUNK_SIZE - 1), end)
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(output_col, explode(chunk_values)).drop("_chunk")
