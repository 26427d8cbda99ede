"""Exploratory queries for sanity-checking the sales star schema before relying on its reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnull,
    lag,
    lit,
    month,
    trunc,
    year,
)

from tallymill.functions.dates import age, completed_months, month_key
from tallymill.functions.numbers import percentage, rounded_ratio, integer_divide
from tallymill.functions.text import concat_text
from tallymill.operators.profiling import row_counts
from tallymill.operators.ranking import with_running_sums
from tallymill.operators.star import join_facts_to_dimension
from tallymill.plans import REPORT_DATE
from tallymill.plans.sales import loading, queries
from tallymill.plans.sales.trends import filter_dated_lines
from tallymill.sources.store import TableStore
from tallymill.sources.tables import read_table, read_tables


def all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order lines from the sales fact table."""
    return read_table(spark, data_dir, "fact_sales")


def undated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a null order date, which time-based reports exclude."""
    return all_lines(spark, data_dir).filter(isnull("order_date"))


def line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's order date, sales amount and list value (quantity times price)."""
    list_value = col("quantity").cast("long") * col("price")
    return all_lines(spark, data_dir).select(
        "order_date", "sales_amount", list_value.alias("list_value")
    )


def misbilled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose amount is not quantity times price, with the overcharge and integer unit price charged."""
    overcharge = col("sales_amount") - col("quantity").cast("long") * col("price")
    charged_price = integer_divide("sales_amount", "quantity")
    lines = all_lines(spark, data_dir).filter(overcharge != 0)
    return lines.select(
        "order_number",
        "product_key",
        overcharge.alias("overcharge"),
        charged_price.alias("charged_price"),
    )


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its product category, customer country and number of dimension matches."""
    fact, customers, products = read_tables(
        spark, data_dir, "fact_sales", "dim_customers", "dim_products"
    )
    lines = fact.select(
        "order_number",
        "product_key",
        "customer_key",
        "sales_amount",
        lit(1).alias("listings"),
    )
    with_category = join_facts_to_dimension(
        lines, products, "product_key", ["category"], ["listings"]
    )
    with_country = join_facts_to_dimension(
        with_category, customers, "customer_key", ["country"], ["listings"], probe=fact
    )
    return with_country.select(
        "order_number", "category", "country", "sales_amount", "listings"
    )


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total line count and the non-null count of each column."""
    lines = all_lines(spark, data_dir)
    return lines.agg(
        count("*").alias("line_count"),
        *(count(name).alias(name) for name in lines.columns)
    )


def yearly_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and distinct customers per year."""
    by_year = filter_dated_lines(all_lines(spark, data_dir)).groupBy(
        year("order_date").alias("order_year")
    )
    return by_year.agg(
        count("*").alias("line_count"),
        count_distinct("customer_key").alias("customers"),
    )


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed sales and list value (quantity times price) per year."""
    by_year = line_values(spark, data_dir).groupBy(
        year("order_date").alias("order_year")
    )
    return by_year.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("list_value").alias("list_value"),
    )


def year_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's percentage of total sales."""
    share = percentage("total_sales", F.sum("total_sales").over(Window.partitionBy()))
    return yearly_revenue(spark, data_dir).select(
        "order_year", "total_sales", share.alias("percentage")
    )


def above_average_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years with sales above the yearly average."""
    yearly_sales = (
        yearly_revenue(spark, data_dir)
        .dropna(subset="order_year")
        .drop("list_value")
        .toDF("year", "sales")
    )
    return yearly_sales.filter(col("sales") > yearly_sales.agg(avg("sales")).scalar())


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per year and month to help detect missing data loads."""
    date_parts = [
        year("order_date").alias("order_year"),
        month("order_date").alias("order_month"),
    ]
    return (
        all_lines(spark, data_dir)
        .groupBy(*date_parts)
        .agg(count("*").alias("line_count"))
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per calendar month."""
    by_month = filter_dated_lines(all_lines(spark, data_dir)).groupBy(
        trunc("order_date", "month").alias("month")
    )
    return by_month.agg(F.sum("sales_amount").alias("total_sales")).withColumn(
        "month", month_key("month")
    )


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in sales, skipping months with no lines."""
    previous_sales = lag("total_sales").over(Window.orderBy("month"))
    return monthly_sales(spark, data_dir).withColumn(
        "change", col("total_sales") - previous_sales
    )


def running_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with their cumulative average."""
    return monthly_sales(spark, data_dir).withColumn(
        "average", avg("total_sales").over(Window.orderBy("month"))
    )


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's cumulative spend through each of their order dates."""
    by_customer_date = filter_dated_lines(all_lines(spark, data_dir)).groupBy(
        "customer_key", "order_date"
    )
    cumulative_window = Window.partitionBy("customer_key").orderBy("order_date")
    return by_customer_date.agg(
        F.sum(F.sum("sales_amount")).over(cumulative_window).alias("spend")
    )


def sales_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative sales by order date and number, to identify the order that crossed a milestone."""
    sort_cols = ["order_date", "order_number"]
    order_totals = (
        filter_dated_lines(all_lines(spark, data_dir))
        .groupBy(*sort_cols)
        .agg(F.sum("sales_amount").alias("sales"))
    )
    return with_running_sums(order_totals, sort_cols, {"sales_to_date": "sales"})


def order_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first and last order dates."""
    by_product = all_lines(spark, data_dir).groupBy("product_key")
    return by_product.agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
    )


def product_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed months between each product's first and last order."""
    lifespan_months = completed_months("first_day", "last_day")
    return order_date_ranges(spark, data_dir).select(
        "product_key", lifespan_months.alias("months")
    )


def mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean price across its order lines."""
    return (
        all_lines(spark, data_dir)
        .groupBy("product_key")
        .agg(avg("price").alias("mean_price"))
    )


def realised_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales per unit, or null if its quantity net of returns is zero."""
    sales_per_unit = rounded_ratio(F.sum("sales_amount"), F.sum("quantity"))
    return (
        all_lines(spark, data_dir)
        .groupBy("product_key")
        .agg(sales_per_unit.alias("realised_price"))
    )


def yearly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product and year, with each product's yearly mean."""
    by_product_year = filter_dated_lines(all_lines(spark, data_dir)).groupBy(
        "product_key", year("order_date").alias("order_year")
    )
    mean_units = avg("units").over(Window.partitionBy("product_key"))
    return by_product_year.agg(F.sum("quantity").alias("units")).withColumn(
        "mean_units", mean_units
    )


def products_in_cost_range(
    spark: SparkSession, data_dir: str, lowest: int = 100, highest: int = 500
) -> DataFrame:
    """Return products with a cost between ``lowest`` and ``highest``, inclusive."""
    products = read_table(spark, data_dir, "dim_products")
    return products.filter(col("cost").between(lowest, highest)).select(
        "product_key", "product_name", "cost"
    )


def customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer dimension rows per country and gender."""
    customers = read_table(spark, data_dir, "dim_customers")
    return customers.groupBy("country", "gender").agg(count("*").alias("customers"))


def customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's full name, formatted as in the reports."""
    full_name = concat_text("first_name", lit(" "), "last_name")
    return read_table(spark, data_dir, "dim_customers").select(
        "customer_key", full_name.alias("customer_name")
    )


def customer_ages(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return each customer's age. A negative age indicates a mistyped birthdate."""
    customers = read_table(spark, data_dir, "dim_customers")
    return customers.select(
        "customer_key", "birthdate", age("birthdate", as_of).alias("age")
    )


def vip_customers(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return VIP customers from the published report view."""
    vips = queries.customer_report(spark, data_dir, as_of).filter(
        col("customer_segment") == "VIP"
    )
    return vips.select("customer_key", "customer_name", "total_sales", "recency")


def published_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = "sales_star",
) -> DataFrame:
    """Copy the three star schema tables into a namespace for SQL users and return the published row counts."""
    store = TableStore(spark, output_dir)
    store.write_together(
        {table: read_table(spark, data_dir, table) for table in loading.STAR_TABLES}
    )
    return row_counts(loading.publish_star_schema(store, namespace), "table_name")


def loaded_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export and return the number of rows in each table."""
    return row_counts(
        _load_preview(spark, data_dir, TableStore(spark, output_dir)), "table_name"
    )


def loaded_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export and return the typed product dimension."""
    return _load_preview(spark, data_dir, TableStore(spark, output_dir))["dim_products"]


def loaded_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV export, overwriting any previous load, and return the customer dimension."""
    return _load_preview(spark, data_dir, TableStore(spark, output_dir))[
        "dim_customers"
    ]


def _load_preview(
    spark: SparkSession, data_dir: str, store: TableStore
) -> dict[str, DataFrame]:
    return loading.load_export(
        read_table(spark, data_dir, "export_lines"), store, "sales_preview"
    )
