"""Clean the raw inventory: cast types, add a surrogate key and convert prices from minor to major currency units.

Cleaning always starts from the raw table, so reruns are idempotent and never convert a price twice.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from tallymill.operators.cleaning import delete_where, cast_columns
from tallymill.operators.constraints import Rules, max_length_rules, split_by_rules
from tallymill.operators.ranking import with_row_number
from tallymill.sources.store import TableStore

PRICE_COLUMNS = ("mrp", "discounted_selling_price")

# Column types and maximum string lengths of the target schema.
DECLARED_TYPES = {
    "mrp": "decimal(8,2)",
    "discount_percent": "decimal(5,2)",
    "discounted_selling_price": "decimal(8,2)",
}
LENGTH_LIMITS = {"category": 120, "name": 150}

# Largest integers that fit the decimal types above.
MAX_PRICE = 999_999
MAX_DISCOUNT = 999


def build_validation_rules() -> Rules:
    """Return named predicates that are true when a raw row violates the target schema."""

    def is_out_of_range(column: str, limit: int) -> Column:
        return (col(column) < -limit) | (col(column) > limit)

    return {
        "null_name": isnull("name"),
        **max_length_rules(LENGTH_LIMITS),
        "price_range": is_out_of_range("mrp", MAX_PRICE)
        | is_out_of_range("discounted_selling_price", MAX_PRICE),
        "discount_range": is_out_of_range("discount_percent", MAX_DISCOUNT),
    }


def has_zero_price() -> Column:
    """Return a predicate for a zero list price or selling price, which makes a listing invalid."""
    return (col("mrp") == 0) | (col("discounted_selling_price") == 0)


def with_sku_id(raw_df: DataFrame) -> DataFrame:
    """Prepend the surrogate key ``sku_id``, numbered from 1 in load order."""
    return with_row_number(raw_df, ["source_row"], "sku_id").select(
        "sku_id", *raw_df.columns
    )


def stage(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows cast to the target types, and rejected rows with their ``broken_rules``."""
    valid_df, rejected_df = split_by_rules(raw_df, build_validation_rules())
    # Valid rows always cast safely, but Spark may evaluate a downstream filter's cast before the validation filter.
    return (
        cast_columns(valid_df, DECLARED_TYPES, strict=False).drop("source_row"),
        rejected_df,
    )


def drop_invalid(
    staged_df: DataFrame, sku_ids: Collection[int] | None = None
) -> DataFrame:
    """Drop rows matching ``sku_ids`` if provided, otherwise drop rows with a zero price."""
    return delete_where(
        staged_df,
        has_zero_price() if sku_ids is None else col("sku_id").isin(list(sku_ids)),
    )


def convert_prices_to_major_units(staged_df: DataFrame) -> DataFrame:
    """Divide both price columns by 100 using exact decimal arithmetic."""
    return staged_df.withColumns(
        {name: (col(name) / 100).cast(DECLARED_TYPES[name]) for name in PRICE_COLUMNS}
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned listings. ``sku_id`` is included only if ``raw_df`` has it; most queries do not need it."""
    staged_df, _ = stage(raw_df)
    return convert_prices_to_major_units(drop_invalid(staged_df))


def write_clean(raw_df: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the clean, rejected and zero-price tables, and return the clean table."""
    keyed_df = with_sku_id(raw_df)
    staged_df, rejected_df = stage(keyed_df)
    tables = {
        "inventory_clean": clean(keyed_df),
        "inventory_rejected": rejected_df,
        "inventory_zero_prices": staged_df.filter(has_zero_price()),
    }
    return store.write_all(tables)["inventory_clean"]
