"""Grocery inventory jobs. Each reads ``inventory_raw`` from a data directory without modifying it."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.inventory import analysis, cleaning, inspection
from tallymill.plans.inventory.report import run_report
from tallymill.sources.store import TableStore
from tallymill.sources.tables import read_checked_table, read_table


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_raw")


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(_read_raw(spark, data_dir))


def report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str | None = None,
    collated: bool = False,
) -> DataFrame:
    """Write the quality checks, cleaned table and eight analyses, and return revenue and weight per category.

    If ``collated``, names and categories are compared case- and accent-insensitively.
    """
    raw_df = read_checked_table(spark, data_dir, "inventory_raw")
    return run_report(
        raw_df, TableStore(spark, output_dir, run, [raw_df, collated]), collated
    )


def run_collated_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str | None = None,
    collated: bool = True,
) -> DataFrame:
    """Write the report tables ignoring case and accents, and return totals for categories and duplicate names."""
    report_run(spark, data_dir, output_dir, run, collated)
    return inspection.summarize_spelling_variants(
        read_table(spark, data_dir, "inventory_raw"), collated
    )


def clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the cleaned table, with typed columns, a key and converted prices."""
    return cleaning.write_clean(
        _read_raw(spark, data_dir), TableStore(spark, output_dir)
    )


def audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data quality issues for each raw row."""
    return inspection.audit(_read_raw(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw listings by category and by stock status."""
    return inspection.category_and_stock_counts(_read_raw(spark, data_dir))


def repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names that are listed more than once."""
    return inspection.repeated_names(_read_raw(spark, data_dir))


def top_discounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by discount."""
    return analysis.top_discounts(_listings(spark, data_dir), k)


def out_of_stock(
    spark: SparkSession, data_dir: str, min_mrp: int | None = None
) -> DataFrame:
    """Return out-of-stock products, sorted by price descending."""
    return analysis.out_of_stock(_listings(spark, data_dir), min_mrp)


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated revenue and stock value per category."""
    return analysis.revenue(_listings(spark, data_dir))


def premium_low_discount(
    spark: SparkSession, data_dir: str, mrp_above: int = 500, discount_below: int = 10
) -> DataFrame:
    """Return high-priced products with a low discount."""
    return analysis.premium_low_discount(
        _listings(spark, data_dir), mrp_above, discount_below
    )


def top_discount_categories(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` categories by mean discount."""
    return analysis.top_discount_categories(_listings(spark, data_dir), k)


def price_per_gram(
    spark: SparkSession, data_dir: str, min_grams: int = 100
) -> DataFrame:
    """Return the price per gram of products that meet the ``min_grams`` threshold, sorted ascending."""
    return analysis.price_per_gram(_listings(spark, data_dir), min_grams)


def weight_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight band of each product."""
    return analysis.weight_bands(_listings(spark, data_dir))


def stock_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total stock weight per category."""
    return analysis.stock_weight(_listings(spark, data_dir))
