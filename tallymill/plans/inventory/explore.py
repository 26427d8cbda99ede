"""Exploratory queries on the grocery inventory: intermediate cleaning stages, prices and stock."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, upper, when

from tallymill.functions.numbers import rounded_ratio
from tallymill.operators.cleaning import update_where
from tallymill.operators.constraints import count_violations
from tallymill.plans.inventory import cleaning
from tallymill.sources.catalog import create_staging_copy
from tallymill.sources.tables import read_table


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_raw")


def create_staging_table(
    spark: SparkSession, data_dir: str, namespace: str = "staging"
) -> DataFrame:
    """Copy the raw inventory to a staging table in the catalog."""
    return create_staging_copy(_read_raw(spark, data_dir), namespace, "inventory")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each constraint, using ``source_row`` as the primary key."""
    return count_violations(
        _read_raw(spark, data_dir), cleaning.build_validation_rules(), key="source_row"
    )


def sku_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ``sku_id`` to its ``source_row`` so cleaned rows can be traced back to their source."""
    return cleaning.with_sku_id(_read_raw(spark, data_dir).select("source_row"))


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid raw rows cast to the target types, with prices still in minor currency units."""
    return cleaning.stage(_read_raw(spark, data_dir))[0]


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows with their ``sku_id`` surrogate key."""
    return cleaning.stage(cleaning.with_sku_id(_read_raw(spark, data_dir)))[0]


def null_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a null ``quantity`` (pieces per pack). Cleaning keeps these rows."""
    return staged_rows(spark, data_dir).filter(isnull("quantity"))


def zero_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with a zero price. Cleaning drops these rows."""
    return staged_rows(spark, data_dir).filter(cleaning.has_zero_price())


def without_invalid(
    spark: SparkSession, data_dir: str, sku_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return staged rows, excluding ``sku_ids`` if provided or zero-price rows otherwise."""
    return cleaning.drop_invalid(staged_rows(spark, data_dir), sku_ids)


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct categories of the typed rows."""
    return typed_rows(spark, data_dir).select("category").distinct().orderBy("category")


def stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed rows per ``out_of_stock`` value, ignoring case."""
    grouped = typed_rows(spark, data_dir).groupBy(
        upper("out_of_stock").alias("out_of_stock")
    )
    return grouped.agg(count("*").alias("total"))


def with_corrected_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw inventory with negative stock quantities set to zero and flagged as out of stock."""
    updates = {"available_quantity": lit(0), "out_of_stock": lit("TRUE")}
    return update_where(
        _read_raw(spark, data_dir), updates, col("available_quantity") < 0
    )


def stock_levels(spark: SparkSession, data_dir: str, low: int = 5) -> DataFrame:
    """Classify each raw row's stock level as ``none``, ``low``, ``ample`` or ``unknown``."""
    qty = col("available_quantity")
    level = (
        when(qty <= 0, "none")
        .when(qty <= low, "low")
        .when(qty > low, "ample")
        .otherwise("unknown")
    )
    return _read_raw(spark, data_dir).select(
        "source_row", qty, level.alias("stock_level")
    )


def cross_listed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names that appear in more than one category."""
    counts_df = (
        _read_raw(spark, data_dir)
        .groupBy("name")
        .agg(count_distinct("category").alias("categories"))
    )
    return counts_df.filter(col("categories") > 1)


def price_per_piece(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price per piece for each cleaned listing, rounded to two decimal places."""
    unit_price = rounded_ratio("discounted_selling_price", "quantity")
    return cleaning.clean(_read_raw(spark, data_dir)).select(
        "name", "quantity", unit_price.alias("price_per_piece")
    )
