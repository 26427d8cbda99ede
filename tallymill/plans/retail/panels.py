"""Dashboard panels and pivot tables over cleaned order lines. Returns and losses are included as negative values."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_format,
    desc_nulls_last,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallymill.functions.dates import month_key
from tallymill.operators.cleaning import cast_columns
from tallymill.operators.panels import pivot_table
from tallymill.operators.ranking import top_k, top_k_per_group

CATEGORIES = ("Furniture", "Office Supplies", "Technology")
YEARS = (2014, 2015, 2016, 2017)


def total_sales(column: str = "sales") -> Column:
    """Return the ``total_sales`` aggregate expression."""
    return F.sum(column).cast("decimal(20,2)").alias("total_sales")


def total_profit(column: str = "profit") -> Column:
    """Return the ``total_profit`` aggregate expression."""
    return F.sum(column).cast("decimal(22,4)").alias("total_profit")


def panel_labels() -> dict[str, Column]:
    """Return the grouping expression for each panel."""
    return {
        "category": col("category"),
        "product": col("product"),
        "state": col("state"),
        "year": date_format("order_date", "yyyy"),
        "month": month_key("order_date"),
    }


def sales_by(orders: DataFrame, panel: str) -> DataFrame:
    """Sum sales by the panel's grouping key."""
    return orders.groupBy(panel_labels()[panel].alias(panel)).agg(total_sales())


def customers_by(orders: DataFrame, panel: str) -> DataFrame:
    """Count distinct non-null customers by the panel's grouping key."""
    return orders.groupBy(panel_labels()[panel].alias(panel)).agg(
        count_distinct("customer").alias("customers")
    )


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` non-null customers by total profit."""
    totals = (
        orders.filter(isnotnull("customer"))
        .groupBy("customer")
        .agg(total_profit(), total_sales())
    )
    return top_k(
        totals, [desc_nulls_last("total_profit"), "customer"], k, "profit_rank"
    )


def slicer_rankings(
    orders: DataFrame, categories: Sequence[str] = CATEGORIES, k: int = 10
) -> DataFrame:
    """Compute :func:`top_customers` for the ``all`` selection and every non-empty subset of ``categories``.

    Order lines are pre-aggregated by customer and category before being exploded across the selections.
    """
    names = list(dict.fromkeys(categories))
    subsets = [
        subset for size in range(len(names)) for subset in combinations(names, size + 1)
    ]
    selections = array(
        lit("all"),
        *(when(col("category").isin(*subset), "+".join(subset)) for subset in subsets),
    )
    totals = (
        orders.filter(isnotnull("customer"))
        .groupBy("customer", "category")
        .agg(total_profit(), total_sales())
        .withColumn("selection", explode(array_compact(selections)))
        .groupBy("selection", "customer")
        .agg(total_profit("total_profit"), total_sales("total_sales"))
    )
    ranked = top_k_per_group(
        totals,
        ["selection"],
        [desc_nulls_last("total_profit"), "customer"],
        k,
        "profit_rank",
    )
    return ranked.select(
        "selection", "profit_rank", "customer", "total_profit", "total_sales"
    )


def state_year_pivot(orders: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Pivot sales by state and year with row and column totals. Other years and null dates go to ``sales_other``."""
    year = F.year("order_date")
    pivot_key = concat(
        lit("sales_"),
        when(year.isin(list(years)), year.cast("string")).otherwise("other"),
    )
    pivot_values = [f"sales_{name}" for name in (*years, "other")]
    pivoted = pivot_table(
        orders,
        ["state"],
        pivot_key,
        pivot_values,
        "sales",
        "sales_all",
        total_flag="is_total",
    )
    return cast_columns(
        pivoted, dict.fromkeys([*pivot_values, "sales_all"], "decimal(20,2)")
    )


def slicer_cube(orders: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Compute yearly sales and exact distinct customer counts for every non-empty subset of ``categories``.

    Distinct counts are not additive across categories, so each subset is precomputed. Order lines are
    pre-aggregated by customer and year before being exploded across the selections.
    """
    category = col("category")
    per_customer = (
        orders.filter(isnotnull("order_date") & category.isin(list(categories)))
        .groupBy("customer", F.year("order_date").alias("order_year"))
        .agg(
            *(
                bool_or(category == name).alias(f"bought_{index}")
                for index, name in enumerate(categories)
            ),
            *(
                F.sum(when(category == name, col("sales"))).alias(f"sales_{index}")
                for index, name in enumerate(categories)
            ),
        )
    )

    def build_selection_struct(subset: Sequence[int]) -> Column:
        sales_columns = [col(f"sales_{index}") for index in subset]
        return struct(
            lit("+".join(categories[index] for index in subset)).alias("selection"),
            expr(" OR ".join(f"bought_{index}" for index in subset)).alias("bought"),
            when(
                isnotnull(coalesce(*sales_columns)), sum(map(zeroifnull, sales_columns))
            ).alias("sales"),
        )

    indexes = range(len(categories))
    selections = [
        build_selection_struct(subset)
        for size in indexes
        for subset in combinations(indexes, size + 1)
    ]
    return (
        per_customer.select("customer", "order_year", inline(array(*selections)))
        .filter("bought")
        .groupBy("selection", "order_year")
        .agg(total_sales(), count("customer").alias("customers"))
    )
