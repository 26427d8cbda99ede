"""Validation of declared constraints, which Parquet tables do not enforce.

A rule set maps each rule name to a predicate that is true for rows that violate it. A predicate
that evaluates to null is not a violation.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    when,
)

Rules = Mapping[str, Column]


def max_length_rules(limits: Mapping[str, int]) -> dict[str, Column]:
    """Build a ``long_<column>`` rule for each column's maximum length in code points."""
    return {f"long_{name}": length(name) > limit for name, limit in limits.items()}


def violates_any(rules: Rules) -> Column:
    """Return a non-null predicate that is true if a row violates any rule."""
    return coalesce(reduce(operator.or_, rules.values()), lit(False))


def broken_rules(rules: Rules) -> Column:
    """Return an array column with the names of the rules that a row violates."""
    return array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )


def split_by_rules(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding a ``broken_rules`` column to the invalid ones."""
    is_invalid = violates_any(rules)
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "broken_rules", broken_rules(rules)
    )


def count_violations(df: DataFrame, rules: Rules, key: str | None = None) -> DataFrame:
    """Return one row per ``rule`` with its number of ``violations``.

    Passing ``key`` adds two primary key checks: ``null_key`` counts null keys, and ``repeated_key``
    counts duplicates after the first occurrence of each key.
    """
    counts = {name: count_if(is_violated) for name, is_violated in rules.items()}
    if key:
        counts["null_key"] = count_if(isnull(key))
        counts["repeated_key"] = F.count(key) - count_distinct(key)
    totals = df.agg(*(count.alias(name) for name, count in counts.items()))
    return totals.unpivot([], list(counts), "rule", "violations")
