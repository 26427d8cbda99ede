"""Product cost distribution and revenue contribution analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, zeroifnull

from tallymill.functions.numbers import band, percentage, ratio
from tallymill.functions.text import concat_text
from tallymill.operators.panels import grand_total
from tallymill.operators.ranking import rank_by_score
from tallymill.operators.star import join_totals_to_dimension

# Maps each cost band to its inclusive integer upper bound.
COST_BANDS = {"Below 100": 99, "100-500": 500, "500-1000": 1000, "Above 1000": None}


def compute_category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's share of sales of known products, formatted as ``12.50 %``. Includes undated lines."""
    product_sales = fact.groupBy("product_key").agg(
        F.sum("sales_amount").alias("sales")
    )
    category_sales = (
        join_totals_to_dimension(
            product_sales, products, "product_key", ["category"], ["sales"]
        )
        .groupBy("category")
        .agg(F.sum("sales").alias("total_sales"))
    )
    return category_sales.withColumn(
        "overall_sales", grand_total(category_sales, "total_sales")
    ).withColumn(
        "percentage_of_total",
        concat_text(percentage("total_sales", "overall_sales"), lit(" %")),
    )


def count_by_cost_band(products: DataFrame) -> DataFrame:
    """Count products per cost band. Null costs fall into the highest band."""
    return (
        products.groupBy(band("cost", COST_BANDS).alias("cost_range"))
        .agg(count("*").alias("total_products"))
        .orderBy(desc("total_products"))
    )


def compute_pareto(fact: DataFrame) -> DataFrame:
    """Rank products by sales, with the cumulative revenue share of all products with equal or higher sales."""
    totals = (
        fact.filter(isnotnull("product_key"))
        .groupBy("product_key")
        .agg(zeroifnull(F.sum("sales_amount")).alias("total_sales"))
    )
    return rank_by_score(totals, "total_sales").select(
        *totals.columns,
        col("rank").alias("sales_rank"),
        col("running_score").alias("running_sales"),
        ratio("running_score", "total_score").alias("running_share"),
    )
