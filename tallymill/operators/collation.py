"""Case- and accent-insensitive string matching. Whitespace and punctuation remain significant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tallymill.functions.text import fold_case_and_accents
from tallymill.operators.skew import skew_safe_join
from tallymill.sources.scratch import materialize


def distinct_collated(df: DataFrame) -> DataFrame:
    """Deduplicate rows, ignoring case and accents.

    Keeps the smallest row of each group, comparing columns in order and strings by code point.
    """
    keys = (
        fold_case_and_accents(name) if data_type == "string" else name
        for name, data_type in df.dtypes
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*df.columns)).alias("_smallest"))
        .select("_smallest.*")
    )


def build_canonical_mapping(df: DataFrame, column: str) -> DataFrame:
    """Materialize a mapping from each non-canonical value of ``column`` to its ``_smallest`` equivalent spelling."""
    values = df.select(column).dropna().distinct()
    values = materialize(values.withColumn("_folded", fold_case_and_accents(column)))
    canonical = values.groupBy("_folded").agg(F.min(column).alias("_smallest"))
    variants = skew_safe_join(values, canonical, ["_folded"]).filter(
        col(column) != col("_smallest")
    )
    return materialize(variants.select(column, "_smallest"))


def canonicalize_values(df: DataFrame, *mappings: DataFrame) -> DataFrame:
    """Apply each mapping from :func:`build_canonical_mapping` so that equivalent spellings compare equal."""
    result = df
    for mapping in mappings:
        column = mapping.columns[0]
        joined = skew_safe_join(result, mapping, [column], "left", probe=df)
        result = joined.withColumn(column, coalesce("_smallest", column)).select(
            *df.columns
        )
    return result
