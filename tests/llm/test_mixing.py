"""Test source mixing against hand-computed targets and the guarantees of pivotal rounding."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.llm import mixing, queries
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import NO_BROADCAST_OR_COALESCE_CONF, sample_dir, settings


def weights(spark, weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight int"
    )


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    docs = documents(spark, [""] * 6, source=["é", None, "b", "Z", "b", "😀"])
    assert dict(mixing.assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "Z": 5,
        "b": 2,
        "é": 1,
        "😀": 5,
        None: 2,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of 300 words, a is capped at 20. That raises b from 60 to 112, above its cap of 80,
    # so c and null split the remaining 200.
    sizes = {"a": 10, "b": 40, "c": 70, None: 60, "unweighted": 20, "blank": 0}
    docs = documents(
        spark, ["w\t" * size or None for size in sizes.values()], source=list(sizes)
    )
    weights_df = weights(
        spark, {"a": 5, "b": 2, "c": 2, None: 1, "blank": 4, "absent": 9}
    )
    rows = mixing.draw(docs, weights_df).collect()
    assert {row.source: row.source_size for row in rows} == sizes
    targets = {
        "a": 20,
        "b": 80,
        "c": 400 / 3,
        None: 200 / 3,
        "unweighted": 0,
        "blank": 0,
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.copies for row in rows} == {
        "a": 2,
        "b": 2,
        "c": 2,
        None: 1,
        "unweighted": 0,
        "blank": 0,
    }


def test_rounding_is_accurate_unbiased_deterministic_and_udf_free(
    spark, checked_writes
):
    sizes = [1 + 29 * (i % 2) for i in range(4000)]
    docs = documents(
        spark, ["w " * size for size in sizes], source=["hot"] * 3000 + ["small"] * 1000
    )
    weights_df = weights(spark, {"hot": 9, "small": 17})
    config = mixing.MixConfig(volume=0.65, fan_in=16)
    sampled_df = mixing.draw(docs, weights_df, config)
    rows = sampled_df.collect()
    for source, target, rate in ("hot", 13_950, 0.3), ("small", 26_350, 1.7):
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            target, abs=15
        )
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
        assert 2 * sum(row.copies for row in source_rows if row.size == 1) / len(
            source_rows
        ) == pytest.approx(rate, abs=0.06)

    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert sorted(
            mixing.draw(docs.repartition(5), weights_df, config).collect()
        ) == sorted(rows)
    plans = [
        *checked_writes,
        sampled_df._jdf.queryExecution().executedPlan().toString(),
    ]
    assert not re.search("EvalPython|InPandas|InArrow", "".join(plans))


def test_mix_upsamples_rows_and_preserves_columns(spark):
    docs = documents(
        spark,
        ["a b", "a b", "c", "d e f"],
        doc_id=[1, 1, None, 2],
        source=["x", "x", None, "y"],
    )
    weights_df = weights(spark, {"x": 1, None: 1})
    mixed_df = mixing.mix(
        with_clashing_columns(docs),
        weights_df,
        mixing.MixConfig(volume=10, max_copies=3),
    )
    assert mixed_df.dtypes == with_clashing_columns(docs).dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 6, None: 3}
    assert_clashing_columns_preserved(mixed_df.collect())


def test_rounding_error_is_bounded_and_under_one_percent_for_most_small_sources(spark):
    by_source = queries.source_mix(spark, sample_dir("sf0.01")).groupBy(
        "source", "target"
    )
    rows = by_source.agg(
        F.abs(F.sum("taken") - col("target")).alias("error"),
        F.max("size").alias("largest"),
    ).collect()
    assert len(rows) == 20 and all(row.error <= row.largest / 2 for row in rows)
    assert sum(row.error < 0.01 * row.target for row in rows) >= 15
