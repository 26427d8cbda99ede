"""DuckDB reference queries for each streaming job's result after all input is processed."""

from tallymill.plans.cafe.expected import METRICS
from tallymill.plans.layoffs.expected import CLEAN
from tallymill.plans.sales.expected import LIFESPAN, segment_sql

SALES_BY_CATEGORY = """
    SELECT strftime(order_date, '%Y-%m') AS order_month, category, count(*) AS line_count,
           sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity
    FROM fact_sales JOIN dim_products USING (product_key) WHERE order_month IS NOT NULL GROUP BY ALL"""

CUSTOMER_PROFILES = f"""
    SELECT *, {segment_sql("total_sales")} AS customer_segment
    FROM (SELECT customer_key, count(*) AS line_count, sum(sales_amount)::BIGINT AS total_sales,
                 min(order_date) AS first_order_date, max(order_date) AS last_order_date, {LIFESPAN} AS lifespan
          FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)"""

LAYOFFS_CLEAN = CLEAN

CAFE_HOURLY = f"""
    SELECT store_location, date_trunc('hour', sold_at) AS hour_start, {METRICS}
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM cafe_sales WHERE received_at - INTERVAL 1 DAY <= sold_at)
    GROUP BY 1, 2"""
