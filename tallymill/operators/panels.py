"""Dashboard building blocks: slicers, panels, shares of totals and pivot tables."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallymill.functions.numbers import ratio


def build_slicer_filter(slicers: Iterable[tuple[Column, Collection | None]]) -> Column:
    """Build a predicate that restricts each field to its selected values. Fields with no selection are unfiltered."""
    condition = lit(True)
    for field, selected_values in slicers:
        if selected_values:
            condition &= field.isin(list(selected_values))
    return condition


def explode_panels(
    df: DataFrame, selections: Mapping[str, Column], panels: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into one row per matching ``selection`` and per ``panel``, with its panel ``label``.

    A single aggregation of the result computes a whole dashboard. Unlike grouping sets, this preserves
    the partitioning of ``df``, so distinct counts need no additional shuffle.
    """
    selection_names = array(
        *(when(condition, name) for name, condition in selections.items())
    )
    labels = [
        struct(lit(name).alias("panel"), label.cast("string").alias("label"))
        for name, label in panels.items()
    ]
    exploded = df.withColumn("selection", explode(selection_names)).filter(
        isnotnull("selection")
    )
    return exploded.select("*", inline(array(*labels)))


def with_selection_shares(
    cells: DataFrame, subtotals: DataFrame, shares: Mapping[str, str]
) -> DataFrame:
    """Add each cell's share of its selection total. ``shares`` maps output column names to measures.

    The denominators are summed from ``subtotals`` into one row per selection and then broadcast.
    """
    totals = subtotals.groupBy("selection").agg(
        *(F.sum(measure).alias(name) for name, measure in shares.items())
    )
    return cells.join(broadcast(totals), "selection").withColumns(
        {name: ratio(measure, name) for name, measure in shares.items()}
    )


def grand_total(aggregates: DataFrame, measure: str) -> Column:
    """Return the sum of ``measure`` over all groups as a scalar subquery.

    The subquery reuses the aggregation's shuffle, and the groups stay distributed across partitions.
    """
    return aggregates.agg(F.sum(measure)).scalar()


def with_share(aggregates: DataFrame, measure: str, share_col: str) -> DataFrame:
    """Add each group's unrounded share of the grand total of ``measure``."""
    return aggregates.withColumn(
        share_col, ratio(measure, grand_total(aggregates, measure))
    )


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: Column,
    pivot_values: Sequence[str],
    measure: str,
    row_total: str,
    total_flag: str | None = None,
) -> DataFrame:
    """Sum ``measure`` by ``index`` into one column per pivot value, plus an overall ``row_total`` column.

    Empty cells are null. ``total_flag`` adds a row of column totals and names the flag column that
    distinguishes it from a row with a null index. The input is scanned and shuffled once.
    """
    labelled = df.withColumn("_heading", pivot_col)
    agg_exprs = [
        F.sum(when(col("_heading") == name, col(measure))).alias(name)
        for name in pivot_values
    ]
    agg_exprs.append(F.sum(measure).alias(row_total))
    pivoted = labelled.groupBy(*index).agg(*agg_exprs)
    if not total_flag:
        return pivoted
    totals = pivoted.agg(
        *(
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in pivoted.dtypes[len(index) :]
        )
    )
    return pivoted.select(lit(False).alias(total_flag), "*").unionByName(
        totals.withColumn(total_flag, lit(True)), allowMissingColumns=True
    )
