"""Sorting, top-k, ranking and running sums over tables that are too large for a single task.

An unpartitioned window sorts the whole table in one task. These operators instead range-partition
the rows, compute row numbers or sums within each partition, and add the totals of the preceding
partitions as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tallymill.operators.skew import equi_join, skew_safe_join
from tallymill.sources.scratch import materialize

Order = Sequence[Column | str]


def sort_evenly(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort, breaking ties by a hash of the row. A plain sort would send all tied rows to one partition."""
    return rows.orderBy(*order, xxhash64(*rows.columns))


def top_k(
    rows: DataFrame, order: Order, k: int, rank_col: str | None = None
) -> DataFrame:
    """Return the first ``k`` rows, numbered from 1 in ``rank_col`` if given."""
    top_rows = rows.orderBy(*order).limit(k)
    return (
        top_rows.withColumn(rank_col, row_number().over(Window.orderBy(*order)))
        if rank_col
        else top_rows
    )


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    numbered = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return numbered.filter(col(rank_col) <= k)


def top_ranks_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    k: int,
    rank_col: str,
    dense: bool = False,
) -> DataFrame:
    """Return rows ranked ``k`` or better in their group by descending score, nulls last. Ties share a rank.

    All tied rows are kept. A ranking window cannot discard ties early, and most of a large group may be tied.
    Distinct scores are therefore ranked and joined back, in a join that adaptive execution can broadcast or split.
    """
    score_counts = rows.groupBy(*group_cols, score_col).agg(count("*").alias("_tied"))
    top_scores = top_k_per_group(
        score_counts, group_cols, [desc_nulls_last(score_col)], k, rank_col
    )
    if not dense:
        running_count = F.sum("_tied").over(
            Window.partitionBy(*group_cols).orderBy(rank_col)
        )
        top_scores = top_scores.withColumn(
            rank_col, running_count - col("_tied") + 1
        ).filter(col(rank_col) <= k)
    ranks = top_scores.select(*group_cols, score_col, col(rank_col).cast("int"))
    return equi_join(rows, ranks, [*group_cols, score_col], match_nulls=True)


def with_row_number(rows: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. The numbering is deterministic if ``order`` has no ties."""
    sorted_rows = _assign_range_partitions(rows, order).sortWithinPartitions(*order)
    partitioned = materialize(
        sorted_rows.withColumn("_place", monotonically_increasing_id())
    )
    partition_stats = partitioned.groupBy("_range").agg(
        count("*").alias("_size"), F.min("_place").alias("_first")
    )
    offsets = partition_stats.select(
        "_range", (_partition_offset("_size") - col("_first") + 1).alias("_shift")
    )
    numbered = partitioned.join(broadcast(offsets), "_range")
    return numbered.select(
        *rows.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def with_running_sums(
    rows: DataFrame, order: Order, sums: Mapping[str, str]
) -> DataFrame:
    """Add running sums. ``sums`` maps output names to input columns. Ties share a sum; nulls count as 0."""
    return _add_running_sums(
        materialize(_assign_range_partitions(rows, order)), order, sums
    )


def rank_by_score(rows: DataFrame, score_col: str) -> DataFrame:
    """Add each row's global rank and running score in descending score order, plus the total score.

    ``rank`` is 1 plus the number of higher scores and ``running_score`` is the sum of all equal or higher
    scores; both are null for a null score. ``total_score`` is the sum of all scores. Ranking distinct
    scores rather than rows avoids skew when many rows are tied.
    """
    partitioned = materialize(
        _assign_range_partitions(rows, [desc(score_col), xxhash64(*rows.columns)])
    )
    score_totals = (
        partitioned.filter(isnotnull(score_col))
        .groupBy(score_col)
        .agg(
            F.min("_range").alias("_range"),
            count("*").alias("_tied"),
            F.sum(score_col).alias("_subtotal"),
        )
    )
    ranks = _add_running_sums(
        score_totals,
        [desc(score_col)],
        {"_reached": "_tied", "running_score": "_subtotal"},
    ).select(
        score_col, (col("_reached") - col("_tied") + 1).alias("rank"), "running_score"
    )
    return skew_safe_join(partitioned, ranks, [score_col], "left").select(
        *rows.columns,
        "rank",
        "running_score",
        partitioned.agg(F.sum(score_col)).scalar().alias("total_score")
    )


def _assign_range_partitions(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition rows and add the partition id. Spark samples the bounds randomly, so materialize before reuse."""
    return rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())


def _add_running_sums(
    partitioned: DataFrame, order: Order, sums: Mapping[str, str]
) -> DataFrame:
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    offsets = totals.select(
        "_range", *(_partition_offset(name).alias(name) for name in sums)
    )
    window = Window.partitionBy("_range").orderBy(*order)
    running_sums = {
        name: col(name) + zeroifnull(F.sum(column).over(window))
        for name, column in sums.items()
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(running_sums)
        .drop("_range")
    )


def _partition_offset(column: str) -> Column:
    """Sum ``column`` over all preceding range partitions.

    The unpartitioned window covers only one row per shuffle partition, which is also small enough to broadcast.
    """
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return zeroifnull(F.sum(column).over(preceding_window))
