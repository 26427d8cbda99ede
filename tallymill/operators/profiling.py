"""Data profiling: row counts, value frequencies and column statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    trim,
    when,
    zeroifnull,
)

from tallymill.functions.lists import split_list
from tallymill.operators.merging import union_all


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the ``row_count`` of each table, with the table name in ``name_col``."""
    return union_all(
        df.agg(lit(table_name).alias(name_col), count("*").alias("row_count"))
        for table_name, df in tables.items()
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (``total``) of each ``value`` per ``field``, including nulls, in a single scan."""
    return (
        df.unpivot([], list(columns), "field", "value")
        .groupBy("field", "value")
        .agg(_count_as_total())
    )


def entry_counts(df: DataFrame, column: str) -> DataFrame:
    """Count occurrences (``total``) of each trimmed ``entry`` in a column of comma-separated lists."""
    entries = df.select(explode(split_list(column)).alias("entry"))
    return entries.groupBy(trim("entry").alias("entry")).agg(_count_as_total())


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: ``row_count``, ``null_count``, exact ``distinct_count`` and, for text, ``total_chars``."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    counts = value_counts(
        df.select(*(col(name).cast("string") for name in df.columns)), df.columns
    )
    # Zero-count placeholder rows ensure that every column appears even when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("field"),
        lit(None).alias("value"),
        lit(0).alias("total"),
    )
    total = col("total")
    return (
        counts.unionByName(placeholders)
        .groupBy("field")
        .agg(
            F.sum(total).alias("row_count"),
            F.sum(when(isnull("value"), total)).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum(zeroifnull(length("value")) * total).alias("total_chars"),
        )
        .withColumn(
            "total_chars", when(col("field").isin(string_columns), col("total_chars"))
        )
        .withColumnRenamed("field", "column_name")
    )


def _count_as_total() -> Column:
    return count("*").alias("total")
