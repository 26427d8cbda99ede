"""Tests that results stay correct and partitions balanced when a hot key holds a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)

from tallymill.operators.cleaning import fill_nulls_by_key, number_duplicates
from tallymill.operators.ranking import sort_evenly, top_ranks_per_group
from tallymill.operators.skew import (
    build_preaggregation_predicate,
    explode_range,
    ensure_min_parallelism,
    build_hot_key_predicate,
    equi_join,
    skew_safe_join,
    aggregate_with_single_shuffle,
)
from tests.support import NO_BROADCAST_OR_COALESCE_CONF, collect_multiset, settings

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def planned_as_large(spark):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 5000)
    return spark.range(NUM_ROWS, numPartitions=32).select(
        key.alias("key"), (col("id") % 50).alias("value")
    )


def largest_partition_share(df):
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_predicate_matches_only_hot_key(spark, hot_key):
    df = make_skewed_df(spark, hot_key)
    assert collect_multiset(
        df.filter(build_hot_key_predicate(df, ["key"])).select("key").distinct()
    ) == {(hot_key,): 1}


def test_hot_key_predicate_is_none_for_uniform_keys(spark):
    assert build_hot_key_predicate(spark.range(NUM_ROWS), ["id"]) is None


@pytest.mark.parametrize("hot_key", [7, None])
def test_preaggregation_predicate_isolates_hot_key_without_dropping_rows(
    spark, hot_key
):
    df = make_skewed_df(spark, hot_key)
    needs_preaggregation = build_preaggregation_predicate(
        df, spark.range(5000).toDF("key"), "key", 8
    )
    assert collect_multiset(
        df.filter(needs_preaggregation).select("key").distinct()
    ) == {(hot_key,): 1}
    assert (
        df.filter(needs_preaggregation).count()
        + df.filter(~needs_preaggregation).count()
        == NUM_ROWS
    )


@pytest.mark.parametrize(("keys", "busy_rows"), [(5000, 0), (100, NUM_ROWS)])
def test_uniform_keys_are_preaggregated_only_at_high_fact_to_dimension_ratio(
    spark, keys, busy_rows
):
    df = spark.range(NUM_ROWS).select((col("id") % keys).alias("key"))
    assert (
        df.filter(
            build_preaggregation_predicate(df, spark.range(keys).toDF("key"), "key", 8)
        ).count()
        == busy_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("hot_key", "match_nulls"), [(7, False), (-1, False), (None, False), (None, True)]
)
def test_salted_join_matches_unsalted_join(spark, how, hot_key, match_nulls):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (-5, "e")], "key long, label string"
    )
    salted_df = skew_safe_join(df, lookup_df, ["key"], how, match_nulls=match_nulls)
    assert collect_multiset(salted_df) == collect_multiset(
        equi_join(df, lookup_df, ["key"], how, match_nulls)
    )


def test_salted_join_distributes_exact_duplicates_across_partitions(spark):
    df = make_skewed_df(spark, 7).select("key")
    lookup_df = spark.range(5000).toDF("key")
    assert largest_partition_share(df.join(lookup_df, "key")) > 1 / 3
    assert largest_partition_share(skew_safe_join(df, lookup_df, ["key"])) < 1 / 5


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_safe_join(spark.range(1), spark.range(1), ["id"], "full")


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="one type"):
        skew_safe_join(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )


@pytest.mark.parametrize("hot_key", [7, None])
def test_single_shuffle_aggregation_matches_plain_aggregation(spark, hot_key):
    def aggregate(df):
        return df.distinct().groupBy("key").agg(F.sum("value"))

    df = make_skewed_df(spark, hot_key)
    assert collect_multiset(
        aggregate_with_single_shuffle(df, "key", aggregate)
    ) == collect_multiset(aggregate(df))


def test_keys_per_partition_stay_bounded_as_table_grows(spark):
    def get_max_keys_per_partition(num_rows):
        partition_ids_df = aggregate_with_single_shuffle(
            spark.range(num_rows), "id", lambda df: df.select(spark_partition_id())
        )
        return max(
            num_keys
            for _, num_keys in partition_ids_df.toDF("task")
            .groupBy("task")
            .count()
            .collect()
        )

    assert get_max_keys_per_partition(3_000_000) < 1.2 * get_max_keys_per_partition(
        1_000_000
    )


@pytest.mark.parametrize(
    ("size", "is_dealt_out"), [(10, False), (10**6, True), (10**13, False)]
)
def test_ensure_min_parallelism_repartitions_only_medium_tables(
    spark, size, is_dealt_out
):
    df = spark.range(size, numPartitions=1)
    assert (ensure_min_parallelism(df) is not df) == (
        is_dealt_out and spark.sparkContext.defaultParallelism > 1
    )


def test_explode_range_emits_each_value_once_across_chunks(spark):
    bounds = [(1, 0), (5, 5), (-2, 25_000), (1, 10_000), (None, 3)]
    exploded_df = explode_range(
        spark.createDataFrame(bounds, "a long, b long"), col("a"), col("b"), "n"
    )
    assert collect_multiset(exploded_df) == {
        (a, b, n): 1 for a, b in bounds[:-1] for n in range(a, b + 1)
    }


def test_number_duplicates_distributes_large_group_across_partitions(spark):
    numbered_df = number_duplicates(
        spark.range(1_000_000).select(lit("same").alias("text"))
    )
    stats = numbered_df.agg(
        count("*"), count_distinct("row_num"), F.min("row_num"), F.max("row_num")
    ).first()
    assert tuple(stats) == (1_000_000, 1_000_000, 1, 1_000_000)
    assert largest_partition_share(numbered_df) < 1 / 4


def test_sort_distributes_ties_across_partitions(spark):
    sorted_df = sort_evenly(make_skewed_df(spark, 7), "key")
    assert largest_partition_share(sorted_df) < 1 / 5


def test_ranking_distributes_ties_in_large_group_across_partitions(spark):
    df = spark.range(NUM_ROWS, numPartitions=32).select(
        lit("all").alias("team"), "id", lit(1).alias("score")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        ranked_df = top_ranks_per_group(df, ["team"], "score", 3, "rank")
        rows = ranked_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.id, row.rank) for row in rows) == [
        (row_id, 1) for row_id in range(NUM_ROWS)
    ]
    assert max(Counter(row.task for row in rows).values()) < NUM_ROWS / 5


def test_fill_nulls_preserves_all_rows_with_hot_key(spark):
    df = make_skewed_df(spark, 7).withColumn(
        "value", when(col("value") > 40, col("value"))
    )
    filled_df = fill_nulls_by_key(df, "key", "value")
    assert collect_multiset(filled_df.select("key")) == collect_multiset(
        df.select("key")
    )
    assert filled_df.filter("key = 7 AND value IS NULL").isEmpty()
