"""Customer and product reports, defined in SQL so they can be published as views.

Both pre-aggregate the dated order lines by key before joining the dimension, so hot customer or
product keys are reduced map-side.

By default, "orders" and "products" are line counts, the average order value is truncated, and duplicate
dimension rows (same key and attributes) multiply the totals, matching the fan-out of a row-level join.
``corrected=True`` uses distinct counts, keeps the cents, deduplicates those dimension rows
and applies the corrected segmentation rules.
"""

from datetime import date

from pyspark.sql import DataFrame

from tallymill.functions.dates import age_sql, as_of_sql, completed_months_sql
from tallymill.plans.sales.rules import (
    age_group_sql,
    customer_segment_sql,
    product_segment_sql,
)


def customer_report_sql(
    fact: str, customers: str, as_of: date | None = None, corrected: bool = False
) -> str:
    """Return the customer report SQL for two relations. ``as_of`` defaults to the current date at query time."""
    return f"""
        WITH activity AS (
            SELECT customer_key,
                   {_count_sql("order_number", corrected)} AS orders,
                   {_count_sql("product_key", corrected)} AS products,
                   {_ACTIVITY_AGGREGATES_SQL}
            FROM {fact}
            WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
            GROUP BY customer_key
        ),
        listed AS (
            SELECT customer_key,
                   customer_number,
                   concat_ws('', first_name, ' ', last_name) AS customer_name,
                   {age_sql("birthdate", as_of)} AS age,
                   {_listings(corrected)} AS listings
            FROM {customers}
            GROUP BY ALL
        ),
        figures AS (
            SELECT listed.*,
                   products * listings AS total_products,
                   {_metrics_sql(as_of)}
            FROM listed JOIN activity ON {_skew_join_condition("customer_key")}
        )
        SELECT customer_key, customer_number, customer_name, age,
               {age_group_sql("age", corrected)} AS age_group,
               {customer_segment_sql("lifespan", "total_sales", corrected)} AS customer_segment,
               total_orders, total_sales, total_units AS total_quantity_purchased, total_products,
               last_order_date, recency, lifespan,
               {_sales_ratio_sql("total_orders", keep_cents=corrected)} AS avg_order_value,
               {_sales_ratio_sql("lifespan")} AS avg_monthly_spend
        FROM figures
    """


def product_report_sql(
    fact: str, products: str, as_of: date | None = None, corrected: bool = False
) -> str:
    """Return the product report SQL for two relations. ``as_of`` defaults to the current date at query time."""
    return f"""
        WITH activity AS (
            SELECT product_key,
                   {_count_sql("order_number", corrected)} AS orders,
                   count(DISTINCT customer_key) AS buyers,
                   {_ACTIVITY_AGGREGATES_SQL}
            FROM {fact}
            WHERE order_date IS NOT NULL AND product_key IS NOT NULL
            GROUP BY product_key
        ),
        listed AS (
            SELECT product_key, product_name, category, subcategory, cost, {_listings(corrected)} AS listings
            FROM {products}
            GROUP BY ALL
        ),
        figures AS (
            SELECT listed.*, buyers, {_metrics_sql(as_of)}
            FROM listed JOIN activity ON {_skew_join_condition("product_key")}
        )
        SELECT product_key, product_name, category, subcategory, cost, total_orders, total_sales,
               {product_segment_sql("total_sales")} AS product_segment,
               total_units AS total_quantity_sold, buyers AS total_customers,
               lifespan, last_order_date, recency,
               {_sales_ratio_sql("total_orders", keep_cents=corrected)} AS avg_order_revenue,
               {_sales_ratio_sql("lifespan")} AS avg_monthly_revenue
        FROM figures
    """


def build_customer_report(
    fact: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Build the customer report from DataFrames."""
    query = customer_report_sql("{fact}", "{customers}", as_of, corrected)
    return fact.sparkSession.sql(query, fact=fact, customers=customers)


def build_product_report(
    fact: DataFrame,
    products: DataFrame,
    as_of: date | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Build the product report from DataFrames."""
    query = product_report_sql("{fact}", "{products}", as_of, corrected)
    return fact.sparkSession.sql(query, fact=fact, products=products)


_ACTIVITY_AGGREGATES_SQL = """sum(sales_amount) AS sales, sum(quantity) AS units,
               min(order_date) AS first_day, max(order_date) AS last_day"""


def _metrics_sql(as_of: date | None) -> str:
    return f"""orders * listings AS total_orders,
               sales * listings AS total_sales,
               units * listings AS total_units,
               last_day AS last_order_date,
               {completed_months_sql("last_day", as_of_sql(as_of))} AS recency,
               {completed_months_sql("first_day", "last_day")} AS lifespan"""


def _count_sql(column: str, distinct: bool) -> str:
    return f"count(DISTINCT {column})" if distinct else f"count({column})"


def _listings(corrected: bool) -> str:
    """Return SQL for the join fan-out factor: the number of identical dimension rows, or 1 if ``corrected``."""
    return "least(count(*), 1)" if corrected else "count(*)"


def _skew_join_condition(key: str) -> str:
    """Return a null-safe join condition. ``<=>`` forces a separate shuffle on both sides unless one is broadcast,
    which lets adaptive query execution split a skewed key with many distinct dimension rows.
    """
    return f"listed.{key} <=> activity.{key}"


def _sales_ratio_sql(divisor: str, keep_cents: bool = True) -> str:
    """Return SQL that divides total sales by a count or a number of months, treating a zero divisor as one."""
    operator = "/" if keep_cents else "DIV"
    quotient = f"CAST(total_sales AS DECIMAL(20, 0)) {operator} greatest({divisor}, 1)"
    return f"CAST({quotient} AS DECIMAL(20, 2))"
