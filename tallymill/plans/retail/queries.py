"""Retail jobs over the ``retail_orders`` table in a data directory. The source data is never modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, year

from tallymill.operators.panels import pivot_table, build_slicer_filter, with_share
from tallymill.plans.retail import panels
from tallymill.plans.retail.cleaning import clean_orders
from tallymill.plans.retail.dashboard import DEFAULT_SELECTIONS, build_dashboard
from tallymill.sources.store import TableStore
from tallymill.sources.tables import read_table


def _load_clean_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean_orders(read_table(spark, data_dir, "retail_orders"), *columns)


def dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Write the cleaned order lines and all panels, both unfiltered and for the given (or default) categories."""
    store = TableStore(spark, output_dir)
    orders = store.write("retail_orders_clean", _load_clean_orders(spark, data_dir))
    selections = (
        {"all": None, "chosen": categories} if categories else DEFAULT_SELECTIONS
    )
    return store.write("retail_dashboard", build_dashboard(orders, selections))


def by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per product."""
    return panels.sales_by(
        _load_clean_orders(spark, data_dir, "product", "sales"), "product"
    )


def by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per year."""
    return panels.sales_by(
        _load_clean_orders(spark, data_dir, "order_date", "sales"), "year"
    )


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month."""
    return panels.sales_by(
        _load_clean_orders(spark, data_dir, "order_date", "sales"), "month"
    )


def by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's sales and share of total sales."""
    state_sales = panels.sales_by(
        _load_clean_orders(spark, data_dir, "state", "sales"), "state"
    )
    return with_share(state_sales, "total_sales", "sales_share")


def customers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per year."""
    return panels.customers_by(
        _load_clean_orders(spark, data_dir, "order_date", "customer"), "year"
    )


def top_customers(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top ``k`` customers by profit, optionally filtered by category."""
    orders = _load_clean_orders(
        spark, data_dir, "customer", "category", "sales", "profit"
    )
    return panels.top_customers(
        orders.filter(build_slicer_filter([(col("category"), categories)])), k
    )


def slicer_rankings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top ``k`` customers by profit, overall and for each subset of the given (or default) categories."""
    orders = _load_clean_orders(
        spark, data_dir, "customer", "category", "sales", "profit"
    )
    return panels.slicer_rankings(orders, categories or panels.CATEGORIES, k)


def state_year_pivot(
    spark: SparkSession, data_dir: str, years: Sequence[int] = panels.YEARS
) -> DataFrame:
    """Pivot sales by state and year, with row and column totals."""
    return panels.state_year_pivot(
        _load_clean_orders(spark, data_dir, "order_date", "state", "sales"), years
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales and distinct customer counts for every category slicer selection."""
    return panels.slicer_cube(
        _load_clean_orders(
            spark, data_dir, "order_date", "customer", "category", "sales"
        )
    )


def category_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot profit by category and calendar quarter (``undated`` for null dates), with row and column totals."""
    orders = _load_clean_orders(spark, data_dir, "order_date", "category", "profit")
    quarter = coalesce(concat(lit("q"), F.quarter("order_date")), lit("undated"))
    pivot_values = ["q1", "q2", "q3", "q4", "undated"]
    return pivot_table(
        orders, ["category"], quarter, pivot_values, "profit", "whole_year", "is_total"
    )


def filtered_orders(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] | None = DEFAULT_SELECTIONS["furniture_technology"],
    states: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return the cleaned order lines that match the slicer filters, for drilling down into a metric."""
    filters = [
        (col("category"), categories),
        (col("state"), states),
        (year("order_date"), years),
    ]
    return _load_clean_orders(spark, data_dir).filter(build_slicer_filter(filters))
