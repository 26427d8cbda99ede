"""Update and delete operations that return a new DataFrame without modifying their input."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallymill.operators.skew import explode_range, skew_safe_join


def add_null_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Append a column that is null in every row."""
    if name in df.columns:
        raise ValueError(f"there already is a column named {name}")
    return df.withColumn(name, lit(None).cast(data_type))


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast columns to the given types. If ``strict`` is false, invalid values become null."""
    return df.withColumns(
        {
            name: col(name).cast(data_type) if strict else col(name).try_cast(data_type)
            for name, data_type in types.items()
        }
    )


def update_where(
    df: DataFrame, assignments: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Update rows where ``condition`` is true. All assignments are evaluated against the original values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~coalesce(condition, lit(False)))


def number_duplicates(
    df: DataFrame, output_col: str = "row_num", start: int = 1
) -> DataFrame:
    """Number identical rows from 1, treating nulls as equal, and keep those numbered ``start`` or higher.

    Duplicates are counted and then exploded, because a window would sort all copies of a row in one task.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    numbered = explode_range(counts, lit(start), col("_copies"), output_col)
    return numbered.select(*df.columns, col(output_col).cast("int"))


def fill_nulls_by_key(
    df: DataFrame, key: str, column: str, peers: DataFrame | None = None
) -> DataFrame:
    """Fill nulls in ``column`` with the minimum value for the same key in ``peers``.

    ``peers`` defaults to ``df``. Null keys never match. The lookup is aggregated to one value per key
    and joined only to the rows with a missing value, so the join cannot fan out.
    """
    peers = df if peers is None else peers
    is_null = col(column).isNull()
    fill_values = peers.filter(~is_null).groupBy(key).agg(F.min(column).alias(column))
    null_rows = df.filter(is_null).drop(column)
    filled = skew_safe_join(
        null_rows, fill_values, [key], "left", probe=peers.filter(is_null)
    )
    return df.filter(~is_null).unionByName(filled)
