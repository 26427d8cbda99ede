"""Exact quantiles per group. Avoids Spark's ``percentile``, which buffers a group's values in a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    shiftright,
    try_divide,
    when,
)

BAND_BITS = 16


def describe_integers(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``mean``, ``minimum``, ``maximum`` and the named quantiles per group.

    Quantile p of n sorted values is linearly interpolated at position p * (n - 1). Values are first
    aggregated into a histogram. Cumulative counts are then computed at two levels, within and across
    bands of adjacent values, so for 32-bit values no window partition exceeds 65,537 rows.
    """
    histogram = df.groupBy(group_col, col(value_col).alias("value")).agg(
        count("*").alias("rows")
    )
    histogram = histogram.withColumns(
        {
            "band": shiftright("value", BAND_BITS),
            "values": when(isnotnull("value"), col("rows")).otherwise(0),
        }
    )
    group_window = Window.partitionBy(group_col)
    band_offsets = (
        histogram.groupBy(group_col, "band")
        .agg(F.sum("values").alias("values"))
        .select(
            group_col,
            "band",
            (F.sum("values").over(group_window.orderBy("band")) - col("values")).alias(
                "below_band"
            ),
            F.sum("values").over(group_window).alias("value_count"),
        )
    )
    # Each offset row has a null value, so it sorts first and the window propagates its counts through the band.
    band_window = Window.partitionBy(group_col, "band").orderBy("value")
    cumulative_counts = histogram.unionByName(
        band_offsets, allowMissingColumns=True
    ).withColumns(
        {
            "values_so_far": F.sum(coalesce("values", "below_band")).over(band_window),
            "value_count": F.max("value_count").over(band_window),
        }
    )
    total = F.sum(col("value").cast("decimal(10,0)") * col("values"))
    return cumulative_counts.groupBy(group_col).agg(
        F.sum("rows").alias("row_count"),
        F.sum("values").alias("value_count"),
        try_divide(total.cast("double"), F.sum("values")).alias("mean"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        *(
            _quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )


def _quantile(probability: float) -> Column:
    position = (col("value_count") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.min(when(col("values_so_far") > index, col("value"))).cast("double")

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
