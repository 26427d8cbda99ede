"""Individual panels computed from sales line items, for use when the full dashboard is not needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    dayofweek,
    desc_nulls_last,
    explode,
    get,
    hour,
    isnotnull,
    lit,
)

from tallymill.functions.dates import (
    WEEKDAYS,
    WEEKEND,
    hour_key,
    month_key,
    weekday_name,
)
from tallymill.functions.numbers import ratio
from tallymill.operators.panels import pivot_table, with_share
from tallymill.operators.ranking import top_k, top_k_per_group
from tallymill.plans.cafe.lines import footfall, additive_measures


def _aggregate_by(
    lines_df: DataFrame, group_col: Column | str, *measures: str
) -> DataFrame:
    totals_df = lines_df.groupBy(group_col).agg(*additive_measures(), footfall())
    return totals_df.select(totals_df.columns[0], *measures)


def compute_kpis(lines_df: DataFrame) -> DataFrame:
    """Compute total sales, footfall, and average sales and units per transaction. Empty input yields no rows."""
    totals_df = lines_df.agg(*additive_measures(), footfall()).filter(col("orders") > 0)
    return totals_df.select(*_kpi_columns())


def _kpi_columns() -> list[Column | str]:
    averages = ratio("total_sales", "footfall").alias("avg_bill"), ratio(
        "units", "footfall"
    ).alias("avg_units")
    return ["total_sales", "footfall", *averages]


def by_hour(lines_df: DataFrame) -> DataFrame:
    """Return units sold per hour of the day."""
    return _aggregate_by(lines_df, hour_key("sold_at").alias("hour"), "units").orderBy(
        "hour"
    )


def by_weekday(lines_df: DataFrame) -> DataFrame:
    """Return order counts per day of the week, sorted Sunday to Saturday, with a weekend flag."""
    counts_df = _aggregate_by(
        lines_df, dayofweek("sold_at").alias("day"), "orders"
    ).orderBy(asc_nulls_last("day"))
    day_name = get(lit(list(WEEKDAYS)), col("day") - 1)
    return counts_df.select(
        day_name.alias("weekday"), "orders", day_name.isin(*WEEKEND).alias("is_weekend")
    )


def by_month(lines_df: DataFrame) -> DataFrame:
    """Return order counts and sales per month."""
    return _aggregate_by(
        lines_df, month_key("sold_at").alias("month"), "orders", "total_sales"
    ).orderBy("month")


def by_store(lines_df: DataFrame) -> DataFrame:
    """Return footfall and sales per store."""
    return _aggregate_by(lines_df, "store_location", "footfall", "total_sales")


def category_share(lines_df: DataFrame) -> DataFrame:
    """Return each category's sales and share of total sales."""
    return with_share(
        _aggregate_by(lines_df, "product_category", "total_sales"),
        "total_sales",
        "sales_share",
    )


def size_share(lines_df: DataFrame) -> DataFrame:
    """Return each portion size's order count and share of total orders."""
    return with_share(
        _aggregate_by(lines_df, "size", "orders"), "orders", "order_share"
    )


def top_products(lines_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by sales."""
    order_by = [desc_nulls_last("total_sales"), asc_nulls_last("product")]
    return top_k(
        _aggregate_by(lines_df, "product", "total_sales"), order_by, k, "sales_rank"
    )


def slicer_rankings(lines_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products and KPIs per ``sale_month`` and ``weekday``, with ``all`` rollups of each.

    Line items with a null timestamp count only where both dimensions are ``all``. Products and transactions
    are pre-aggregated by month and weekday before being exploded into the four grouping sets.
    """
    slicer_cols = ["sale_month", "weekday"]
    dated_df = lines_df.withColumns(
        {"sale_month": month_key("sold_at"), "weekday": weekday_name("sold_at")}
    )
    sum_exprs = [
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
        F.sum("quantity").alias("quantity"),
    ]

    def aggregate_with_rollups(key: str) -> DataFrame:
        totals_df = dated_df.groupBy(key, *slicer_cols).agg(*sum_exprs)
        for column in slicer_cols:
            totals_df = totals_df.withColumn(column, explode(array(column, lit("all"))))
        return (
            totals_df.dropna(subset=slicer_cols)
            .groupBy(key, *slicer_cols)
            .agg(*sum_exprs)
        )

    metrics_df = (
        aggregate_with_rollups("transaction_id")
        .groupBy(*slicer_cols)
        .agg(*sum_exprs, count("*"))
    )
    products_df = aggregate_with_rollups("product").withColumnRenamed(
        "amount", "product_sales"
    )
    order_by = [desc_nulls_last("product_sales"), asc_nulls_last("product")]
    return (
        top_k_per_group(products_df, slicer_cols, order_by, k, "sales_rank")
        .join(
            metrics_df.toDF(*slicer_cols, "total_sales", "units", "footfall"),
            slicer_cols,
        )
        .select(*slicer_cols, "sales_rank", "product", "product_sales", *_kpi_columns())
    )


def hour_weekday_pivot(lines_df: DataFrame) -> DataFrame:
    """Return units sold per store and hour, pivoted by weekday, for staff scheduling."""
    dated_df = lines_df.filter(isnotnull("sold_at")).withColumn(
        "hour_of_day", hour("sold_at")
    )
    index_cols = ["store_location", "hour_of_day"]
    pivot_df = pivot_table(
        dated_df,
        index_cols,
        weekday_name("sold_at"),
        WEEKDAYS,
        "quantity",
        row_total="all_days",
    )
    return pivot_df.withColumnsRenamed({day: day.lower() for day in WEEKDAYS})
