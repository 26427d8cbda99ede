"""Test ranking, quantile, cleaning, merge and pivot operators against Python references or hand-computed results."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc_nulls_last, lit

from tallymill.operators import (
    cleaning,
    constraints,
    merging,
    panels,
    quantiles,
    ranking,
)
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    collect_multiset,
    settings,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def planned_as_large(spark):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(1)
    return [
        (index, rng.choice([None, 5, 5, rng.randint(-300, 300)]))
        for index in range(1500)
    ]


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, scores, partitions
):
    df = spark.createDataFrame(scores, "id int, score int").repartition(partitions)
    numbered_df = ranking.with_row_number(df, [desc_nulls_last("score"), "id"], "n")
    sorted_rows = sorted(
        scores, key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    )
    assert collect_multiset(numbered_df) == {
        (*row, n): 1 for n, row in enumerate(sorted_rows, start=1)
    }


def test_tied_scores_share_rank_and_running_total(spark, scores):
    non_null = [score for _, score in scores if score is not None]

    def get_expected_metrics(current):
        if current is None:
            return None, None
        return 1 + sum(score > current for score in non_null), sum(
            score for score in non_null if score >= current
        )

    ranked_df = ranking.rank_by_score(
        spark.createDataFrame(scores, "id int, score int"), "score"
    )
    assert collect_multiset(ranked_df) == {
        (*row, *get_expected_metrics(row[1]), sum(non_null)): 1 for row in scores
    }


def test_running_sums_accumulate_across_range_partitions(spark, scores):
    result_df = ranking.with_running_sums(
        spark.createDataFrame(scores, "id int, score int"), ["id"], {"sum": "score"}
    )
    expected_sums = np.cumsum([score or 0 for _, score in scores])
    assert collect_multiset(result_df) == {
        (*row, total): 1 for row, total in zip(scores, expected_sums)
    }


@pytest.mark.parametrize(("dense", "ranks"), [(True, [1, 1, 2, 3]), (False, [1, 1, 3])])
def test_top_ranks_per_group_keeps_ties(spark, dense, ranks):
    df = spark.createDataFrame(
        [(None, 9), (None, 9), (None, 8), (None, None)], "team string, score int"
    )
    top_df = ranking.top_ranks_per_group(df, ["team"], "score", 3, "rank", dense)
    assert sorted(row.rank for row in top_df.collect()) == ranks


def test_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.randint(-(2**31), 2**31 - 1) for _ in range(1001)],
        "tied": [rng.choice([65535, 65536, 65537]) for _ in range(500)],
        "pair": [-(2**31), 2**31 - 1],
        None: [4],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("blank", None)]
    probs = {"p0": 0.0, "p25": 0.25, "p90": 0.9, "p100": 1.0}
    summary_df = quantiles.describe_integers(
        spark.createDataFrame(rows, "g string, v int"), "g", "v", probs
    )
    stats = {row[0]: row[1:] for row in summary_df.collect()}
    assert stats.pop("blank") == (1, 0, *[None] * 7)
    for group, values in groups.items():
        expected_stats = (
            len(values) + 1,
            len(values),
            np.mean(values),
            min(values),
            max(values),
        )
        assert stats[group] == pytest.approx(
            (*expected_stats, *np.quantile(values, list(probs.values()))), rel=1e-12
        )


def test_update_and_delete_use_original_values_and_skip_null_conditions(spark):
    df = spark.createDataFrame([(1, 2), (5, 6), (None, 7)], "a int, b int")
    swapped_df = cleaning.update_where(df, {"a": col("b"), "b": col("a")}, col("a") < 3)
    assert collect_tuples(swapped_df) == [(2, 1), (5, 6), (None, 7)]
    assert collect_tuples(cleaning.delete_where(df, col("a") < 3)) == [
        (5, 6),
        (None, 7),
    ]


def test_add_null_column_raises_if_column_exists(spark):
    with pytest.raises(ValueError, match="id"):
        cleaning.add_null_column(spark.range(1), "id", "int")


def test_fill_nulls_by_key_uses_min_value_and_skips_null_keys(spark):
    rows = [
        ("a", "Retail"),
        ("a", "Food"),
        ("a", None),
        ("b", None),
        (None, "Food"),
        (None, None),
    ]
    filled_df = cleaning.fill_nulls_by_key(
        spark.createDataFrame(rows, "k string, v string"), "k", "v"
    )
    assert collect_multiset(filled_df) == {
        ("a", "Retail"): 1,
        ("a", "Food"): 2,
        ("b", None): 1,
        (None, "Food"): 1,
        (None, None): 1,
    }


def test_validation_rules_split_rows_and_count_violations(spark):
    df = spark.createDataFrame(
        [(1, "😀😀"), (1, "abc"), (None, None)], "id int, name string"
    )
    rules = {
        **constraints.max_length_rules({"name": 2}),
        "has_b": col("name").contains("b"),
    }
    valid_df, rejected_df = constraints.split_by_rules(df, rules)
    assert collect_tuples(valid_df) == [(1, "😀😀"), (None, None)]
    assert collect_tuples(rejected_df) == [(1, "abc", ["long_name", "has_b"])]
    counts = dict(constraints.count_violations(df, rules, key="id").collect())
    assert counts == {"long_name": 1, "has_b": 1, "null_key": 1, "repeated_key": 1}


def test_upsert_replaces_all_matching_rows_with_latest_record_including_nulls(spark):
    schema = "k string, v string, at int"
    target_df = spark.createDataFrame(
        [("a", "x", 0), ("a", "y", 0), ("b", "x", 0), ("b", "x", 0), (None, "x", 0)],
        schema,
    )
    changes_df = spark.createDataFrame(
        [("a", None, 2), ("a", "z", 1), (None, "n", 3), ("c", "c", 4)], schema
    )
    merged_df = merging.upsert_by_key(
        target_df, merging.latest_per_key(changes_df, ["k"], "at"), ["k"]
    )
    assert collect_multiset(merged_df) == {
        ("a", None, 2): 1,
        ("b", "x", 0): 2,
        (None, "n", 3): 1,
        ("c", "c", 4): 1,
    }


@pytest.mark.parametrize("words", [1, 64, merging.BLOOM_WORDS])
def test_upsert_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(merging, "BLOOM_WORDS", words)
    target_df = spark.range(5000).withColumn("is_new", lit(False))
    source_df = spark.range(0, 6000, 7).withColumn("is_new", lit(True))
    merged_df = merging.upsert_by_key(target_df, source_df, ["id"])
    assert collect_multiset(merged_df) == {
        (key, key % 7 == 0): 1 for key in range(6000) if key < 5000 or key % 7 == 0
    }


def test_slicer_filter_combines_fields_and_ignores_empty_selections(spark):
    df = spark.createDataFrame(
        [(1, "x"), (2, "x"), (2, "y"), (None, "x")], "a int, b string"
    )
    a, b = col("a"), col("b")
    assert collect_tuples(
        df.filter(panels.build_slicer_filter([(a, [1, 2]), (b, ["x"])]))
    ) == [(1, "x"), (2, "x")]
    assert df.filter(panels.build_slicer_filter([(a, None), (b, [])])).count() == 4


def test_pivot_table_distinguishes_grand_total_from_null_index(spark):
    df = spark.createDataFrame(
        [("a", "x", 1), (None, "y", 2), (None, "z", 4)], "i string, h string, v int"
    )
    pivot_df = panels.pivot_table(
        df, ["i"], col("h"), ["x", "y"], "v", "all", "is_total"
    )
    assert collect_multiset(pivot_df) == {
        (False, "a", 1, None, 1): 1,
        (False, None, None, 2, 6): 1,
        (True, None, 1, 2, 7): 1,
    }
