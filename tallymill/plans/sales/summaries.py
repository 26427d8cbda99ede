"""Customer and product metrics without segmentation. Distinct counts are exact and division by zero yields null."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, size

from tallymill.functions.dates import age, completed_months
from tallymill.functions.numbers import rounded_ratio, integer_divide
from tallymill.functions.text import concat_text
from tallymill.operators.skew import (
    build_preaggregation_predicate,
    estimate_num_partitions,
)
from tallymill.operators.star import join_totals_to_dimension
from tallymill.plans.sales.trends import filter_dated_lines

# Approximate peak ratio of memory use (a task's sorted rows plus one key's value sets) to the rows' on-disk size.
ACTIVITY_EXPANSION_FACTOR = 60

_ADDITIVE_COLUMNS = ["total_orders", "total_sales", "units", "partner_lines"]


def customer_summary(
    fact: DataFrame, customers: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return one row of metrics per customer in the dimension with at least one dated sale."""
    attributes = [
        "customer_number",
        concat_text("first_name", lit(" "), "last_name").alias("customer_name"),
        age("birthdate", as_of).alias("age"),
    ]
    activity = _aggregate_activity(
        fact, customers, "customer_key", partner="product_key"
    )
    return join_totals_to_dimension(
        activity, customers, "customer_key", attributes, _ADDITIVE_COLUMNS
    ).select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        "total_orders",
        "total_sales",
        col("units").alias("total_quantity_purchased"),
        col("partner_lines").alias("total_products"),
        "last_order_date",
        "lifespan",
        _integer_sales_per_line().alias("avg_order_value"),
        rounded_ratio("total_sales", "lifespan").alias("avg_monthly_spend"),
        "distinct_orders",
        col("partners").alias("distinct_products"),
        rounded_ratio("total_sales", "distinct_orders").alias("sales_per_order"),
    )


def product_summary(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row of metrics per product in the dimension with at least one dated sale."""
    attributes = ["product_name", "category", "subcategory", "cost"]
    activity = _aggregate_activity(
        fact, products, "product_key", partner="customer_key"
    )
    return join_totals_to_dimension(
        activity, products, "product_key", attributes, _ADDITIVE_COLUMNS
    ).select(
        "product_key",
        *attributes,
        "total_orders",
        "total_sales",
        col("units").alias("total_quantity_sold"),
        col("partners").alias("total_customers"),
        "last_order_date",
        "lifespan",
        _integer_sales_per_line().alias("avg_order_revenue"),
        rounded_ratio("total_sales", "lifespan").alias("avg_monthly_revenue"),
        "distinct_orders",
        rounded_ratio("total_sales", "distinct_orders").alias("sales_per_order"),
    )


def _aggregate_activity(
    fact: DataFrame, dimension: DataFrame, key: str, partner: str
) -> DataFrame:
    """Aggregate dated order lines by the dimension ``key``; ``partner`` is the fact table's other foreign key.

    For two distinct counts, Spark expands each row into three and shuffles twice. Only hot keys need that
    plan to spread their rows across tasks. Other keys are shuffled once and are small enough for ``collect_set``:
    any key that would fill over half a partition is hot, and the partition count scales with the input size.
    """

    def aggregate_by_key(
        lines: DataFrame, count_distinct: Callable[[str], Column]
    ) -> DataFrame:
        return lines.groupBy(key).agg(
            count("order_number").alias("total_orders"),
            count_distinct("order_number").alias("distinct_orders"),
            count(partner).alias("partner_lines"),
            count_distinct(partner).alias("partners"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("units"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )

    lines = filter_dated_lines(fact)
    # The dimension join reuses this partitioning, so size it for the larger table.
    num_partitions = max(
        estimate_num_partitions(df, ACTIVITY_EXPANSION_FACTOR)
        for df in (fact, dimension)
    )
    is_hot_key = build_preaggregation_predicate(lines, dimension, key, num_partitions)
    regular_totals = aggregate_by_key(
        lines.filter(~is_hot_key).repartition(num_partitions, key),
        _count_distinct_via_set,
    )
    # Co-partition both results so their union joins the dimension without another shuffle.
    hot_totals = aggregate_by_key(
        lines.filter(is_hot_key), F.count_distinct
    ).repartition(num_partitions, key)
    return regular_totals.unionByName(hot_totals).withColumn(
        "lifespan", completed_months("first_order_date", "last_order_date")
    )


def _count_distinct_via_set(column: str) -> Column:
    return size(collect_set(column)).cast("long")


def _integer_sales_per_line() -> Column:
    return integer_divide("total_sales", "total_orders").cast("decimal(20,2)")
