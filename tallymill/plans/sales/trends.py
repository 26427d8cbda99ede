"""Sales trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    month,
    when,
    year,
)

from tallymill.functions.numbers import decimal_ratio, rounded_ratio
from tallymill.operators.star import join_totals_to_dimension


def filter_dated_lines(fact: DataFrame) -> DataFrame:
    """Return the order lines with a non-null order date."""
    return fact.filter(isnotnull("order_date"))


def aggregate_by_month(fact: DataFrame) -> DataFrame:
    """Aggregate sales, distinct customers and units by month of the year, across all years to show seasonality."""
    return (
        filter_dated_lines(fact)
        .groupBy(month("order_date").alias("order_month"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            count_distinct("customer_key").alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
        .orderBy("order_month")
    )


def running_total(fact: DataFrame) -> DataFrame:
    """Return monthly sales with two running totals: one by ascending sales and one chronological.

    ``moving_average_price`` is the unweighted cumulative average of the monthly average prices.
    The unpartitioned windows process only one row per calendar month, regardless of the input size.
    """
    monthly_sales = (
        filter_dated_lines(fact)
        .groupBy(
            year("order_date").alias("order_year"),
            month("order_date").alias("order_month"),
        )
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            decimal_ratio(F.sum("price"), count("price")).alias("mean_price"),
        )
    )
    sales_window = Window.orderBy(asc_nulls_last("total_sales"))
    time_window = Window.orderBy("order_year", "order_month")
    # Each average is inexact in the 18th decimal place. Round that off first so an exact half does not round down.
    cumulative_avg_price = F.round(avg("mean_price").over(time_window), 15)
    return monthly_sales.select(
        "order_year",
        "order_month",
        "total_sales",
        F.sum("total_sales").over(sales_window).alias("running_total_sales"),
        F.sum("total_sales").over(time_window).alias("running_total_by_time"),
        cumulative_avg_price.cast("decimal(20,2)").alias("moving_average_price"),
    ).orderBy("order_year", "order_month")


def compute_product_yoy(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product name's yearly sales with its own average and its most recent prior year with sales."""
    product_sales = (
        filter_dated_lines(fact)
        .groupBy("product_key", year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("sales"))
    )
    # Range partitioning by name satisfies both the window functions and the output sort order.
    name_order = asc_nulls_last("product_name")
    yearly_sales = (
        join_totals_to_dimension(
            product_sales, products, "product_key", ["product_name"], ["sales"]
        )
        .groupBy("order_year", "product_name")
        .agg(F.sum("sales").alias("current_sales"))
        .repartitionByRange(name_order)
    )
    sales = col("current_sales")
    product_window = Window.partitionBy("product_name")
    with_baselines = yearly_sales.withColumns(
        {
            "average_sales": rounded_ratio(
                F.sum(sales).over(product_window), count(sales).over(product_window)
            ),
            "py_sales": lag(sales).over(product_window.orderBy("order_year")),
        }
    )
    diff_from_avg = sales - col("average_sales")
    diff_from_prior_year = sales - col("py_sales")
    return with_baselines.select(
        "order_year",
        "product_name",
        "current_sales",
        "average_sales",
        diff_from_avg.cast("decimal(20,2)").alias("diff_avg"),
        _label_change(diff_from_avg, "Above Avg", "Below Avg", "Avg").alias(
            "avg_change"
        ),
        "py_sales",
        diff_from_prior_year.alias("diff_py"),
        _label_change(
            diff_from_prior_year, "Increased", "Decreased", "No Change"
        ).alias("change_in_sales"),
    ).sortWithinPartitions(name_order, "order_year")


def _label_change(
    difference: Column, positive_label: str, negative_label: str, default_label: str
) -> Column:
    return (
        when(difference > 0, positive_label)
        .when(difference < 0, negative_label)
        .otherwise(default_label)
    )
