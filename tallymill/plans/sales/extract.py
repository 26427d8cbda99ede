"""Pre-aggregated extracts that BI tools can query without scanning the sales fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    row_number,
    trunc,
    when,
    xxhash64,
    year,
)

from tallymill.functions.dates import month_key
from tallymill.operators.skew import (
    build_preaggregation_predicate,
    fits_broadcast,
    estimate_num_partitions,
)
from tallymill.operators.star import join_facts_to_dimension
from tallymill.plans.sales.trends import filter_dated_lines

# Maps each cube dimension to the flag column that marks its subtotal rows.
CUBE_DIMENSIONS = {
    "order_year": "all_years",
    "category": "all_categories",
    "country": "all_countries",
}

# Approximate in-memory size of the aggregates per customer and cube cell, as a multiple of the fact table's stored size.
CUBE_EXPANSION_FACTOR = 60

# 2**14 registers take 16 KB and give a standard error of about 0.8 percent.
HLL_LG_CONFIG_K = 14


def build_sales_cube(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate lines, sales, units and exact distinct customers by year, category and country, with all subtotals.

    After the category join, one shuffle by customer yields the distinct counts for all eight grouping
    sets, whereas ``cube`` would shuffle eight times the rows. Only skewed customer keys are pre-aggregated
    before that shuffle, which removes the skew. Each task holds the aggregates for all its customers in
    memory, so the partition count scales with the input size and countries are joined after aggregation.
    """
    measures = ["line_count", "total_sales", "total_quantity"]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    lines = fact.select(
        "product_key",
        "customer_key",
        year("order_date").alias("order_year"),
        lit(1).alias("line_count"),
        col("sales_amount").alias("total_sales"),
        col("quantity").alias("total_quantity"),
    )
    with_category = join_facts_to_dimension(
        lines, products, "product_key", ["category"], measures
    ).drop("product_key")

    num_partitions = estimate_num_partitions(fact, CUBE_EXPANSION_FACTOR)
    is_skewed = build_preaggregation_predicate(
        fact, customers, "customer_key", num_partitions
    )
    preaggregated = (
        with_category.filter(is_skewed)
        .groupBy("customer_key", "order_year", "category")
        .agg(*sum_exprs)
    )
    customer_totals = (
        with_category.filter(~is_skewed)
        .unionByName(preaggregated)
        .repartition(num_partitions, "customer_key")
        .transform(_with_subtotal_rows, "order_year")
        .transform(_with_subtotal_rows, "category")
        .groupBy(
            "customer_key", "all_years", "all_categories", "order_year", "category"
        )
        .agg(*sum_exprs)
    )
    # A customer with multiple countries counts once per country, but only once in the all-countries subtotal.
    is_counted = ~col("all_countries") | (col("country_no") == 1)
    return (
        customer_totals.join(
            _customer_countries(customers, num_partitions), "customer_key"
        )
        .transform(_with_subtotal_rows, "country")
        .groupBy(*CUBE_DIMENSIONS.values(), *CUBE_DIMENSIONS)
        .agg(
            *(F.sum(col(name) * col("listings")).alias(name) for name in measures),
            count_if(is_counted).alias("total_customers"),
        )
    )


def _customer_countries(customers: DataFrame, num_partitions: int) -> DataFrame:
    """Count dimension rows per customer and country, numbering each customer's countries from 1."""
    country_counts = customers.groupBy("customer_key", "country").agg(
        count("*").alias("listings")
    )
    # The window adds no shuffle: a table small enough to broadcast needs none, and a larger one shares the join's shuffle.
    country_counts = (
        country_counts.coalesce(1)
        if fits_broadcast(country_counts)
        else country_counts.repartition(num_partitions, "customer_key")
    )
    return country_counts.withColumn(
        "country_no",
        row_number().over(Window.partitionBy("customer_key").orderBy("country")),
    )


def _with_subtotal_rows(rows: DataFrame, dimension: str) -> DataFrame:
    """Emit each row twice: as a detail row, and as a flagged subtotal row with ``dimension`` set to null."""
    flag_col = CUBE_DIMENSIONS[dimension]
    flagged = rows.withColumn(flag_col, explode(lit([False, True])))
    return flagged.withColumn(dimension, when(~col(flag_col), col(dimension)))


def build_monthly_sketches(fact: DataFrame) -> DataFrame:
    """Build monthly line counts and HyperLogLog sketches of customers and orders."""
    sketches = (
        filter_dated_lines(fact)
        .groupBy(trunc("order_date", "month").alias("month"))
        .agg(
            count("*").alias("line_count"),
            _hll_sketch("customer_key").alias("customers"),
            _hll_sketch("order_number").alias("orders"),
        )
    )
    return sketches.withColumn("month", month_key("month"))


def _hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashing them first so that empty strings are not skipped."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LG_CONFIG_K)


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall (``all``) by merging monthly sketches."""
    periods = array("month", expr("left(month, length(month) - 3)"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
    )
