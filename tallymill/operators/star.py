"""Star schema joins between facts and dimensions that may contain duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tallymill.operators.skew import skew_safe_join


def join_totals_to_dimension(
    totals: DataFrame,
    dimension: DataFrame,
    key: str,
    attributes: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add dimension ``attributes`` to facts that are pre-aggregated to a few rows per ``key``.

    The result is equivalent to an inner join before aggregation: unmatched keys are dropped, and a key that
    appears twice with the same attributes doubles the additive ``measures``. However, individual fact rows
    are never shuffled, and duplicate dimension rows become a multiplier instead of fanning out the join.
    """
    dimension_counts = _listings(dimension, key, attributes)
    return _scale_by_match_count(
        skew_safe_join(dimension_counts, totals, [key], probe=dimension), measures
    )


def join_facts_to_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    attributes: Sequence[Column | str],
    measures: Sequence[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`join_totals_to_dimension`, for facts that cannot be pre-aggregated and so may have hot keys."""
    return _scale_by_match_count(
        skew_safe_join(
            facts, _listings(dimension, key, attributes), [key], probe=probe
        ),
        measures,
    )


def _listings(
    dimension: DataFrame, key: str, attributes: Sequence[Column | str]
) -> DataFrame:
    return dimension.groupBy(key, *attributes).agg(count("*").alias("_listings"))


def _scale_by_match_count(joined: DataFrame, measures: Sequence[str]) -> DataFrame:
    return joined.withColumns(
        {name: col(name) * col("_listings") for name in measures}
    ).drop("_listings")
