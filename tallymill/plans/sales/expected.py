"""DuckDB SQL for the expected sales results. These queries join at line level, whereas the Spark jobs pre-aggregate."""

from tallymill.plans.expected import safe_divide_sql, rounded_divide_sql
from tallymill.plans.sales.loading import STAR_TABLES
from tallymill.sources.schemas import SCHEMAS

_AS_OF_DATE = "DATE '2025-01-15'"
_DATED_LINES = "(FROM fact_sales WHERE order_date IS NOT NULL)"
_SALES = "sum(sales_amount)::BIGINT"
_UNITS = "sum(quantity)::BIGINT"


def months_between_sql(start: str, end: str) -> str:
    """Return SQL for the completed months between two dates, negative if ``end`` precedes ``start``."""
    partial_month_adjustment = f"({end} > {start} AND day({end}) < day({start}))::INT - ({end} < {start} AND day({end}) > day({start}))::INT"
    return f"(date_diff('month', {start}, {end}) - ({partial_month_adjustment}))::INT"


def segment_sql(spend: str, threshold_segment: str = "New") -> str:
    """Return SQL for the customer segment.

    ``threshold_segment`` applies to customers who meet the minimum tenure and spent exactly the VIP threshold.
    """
    return f"""CASE WHEN lifespan IS NULL OR lifespan < 12 OR {spend} IS NULL THEN 'New'
                    WHEN {spend} = 5000 THEN '{threshold_segment}' ELSE if({spend} > 5000, 'VIP', 'Regular') END"""


def _age_sql(birthdate: str) -> str:
    return f"trunc({months_between_sql(birthdate, _AS_OF_DATE)} / 12)::INT"


def _age_group_sql(thirties_label: str) -> str:
    return f"""CASE WHEN age < 20 THEN 'Below 20' WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '{thirties_label}'
                    WHEN age < 50 THEN '40-49' ELSE '50 and Above' END"""


def _trend_label_sql(
    difference: str, negative_label: str, neutral_label: str, positive_label: str
) -> str:
    return f"CASE WHEN {difference} < 0 THEN '{negative_label}' WHEN {difference} > 0 THEN '{positive_label}' ELSE '{neutral_label}' END"


LIFESPAN = months_between_sql("min(order_date)", "max(order_date)")

BY_MONTH = f"""
    SELECT month(order_date)::INT AS order_month, {_SALES} AS total_sales,
           count(DISTINCT customer_key) AS total_customers, {_UNITS} AS total_quantity
    FROM {_DATED_LINES} GROUP BY ALL"""

RUNNING_TOTAL = f"""
    WITH months AS (
        SELECT date_trunc('month', order_date) AS month, {_SALES} AS sales, avg(price) AS price
        FROM {_DATED_LINES} GROUP BY ALL)
    SELECT year(m.month)::INT AS order_year, month(m.month)::INT AS order_month, m.sales AS total_sales,
           (SELECT sum(sales)::BIGINT FROM months o WHERE o.sales <= m.sales OR m.sales IS NULL)
               AS running_total_sales,
           (SELECT sum(sales)::BIGINT FROM months o WHERE o.month <= m.month) AS running_total_by_time,
           (SELECT avg(price)::DECIMAL(28, 9)::DECIMAL(20, 2) FROM months o WHERE o.month <= m.month)
               AS moving_average_price
    FROM months m"""

PRODUCT_YOY = f"""
    SELECT order_year, product_name, current_sales,
           {rounded_divide_sql("sum(current_sales) OVER name", "count(current_sales) OVER name")} AS average_sales,
           (current_sales - average_sales)::DECIMAL(20, 2) AS diff_avg,
           {_trend_label_sql("diff_avg", "Below Avg", "Avg", "Above Avg")} AS avg_change,
           lag(current_sales) OVER (name ORDER BY order_year) AS py_sales,
           current_sales - py_sales AS diff_py,
           {_trend_label_sql("diff_py", "Decreased", "No Change", "Increased")} AS change_in_sales
    FROM (SELECT year(order_date)::INT AS order_year, product_name, {_SALES} AS current_sales
          FROM {_DATED_LINES} JOIN dim_products USING (product_key) GROUP BY ALL)
    WINDOW name AS (PARTITION BY product_name)"""

CATEGORY_SHARE = f"""
    WITH lines AS (FROM fact_sales JOIN dim_products USING (product_key))
    SELECT *, coalesce({rounded_divide_sql("100 * total_sales", "overall_sales")}::TEXT, '') || ' %' AS percentage_of_total
    FROM (SELECT category, {_SALES} AS total_sales, (SELECT {_SALES} FROM lines) AS overall_sales
          FROM lines GROUP BY category)"""

COST_BANDS = """
    SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost <= 500 THEN '100-500' WHEN cost <= 1000 THEN '500-1000'
                ELSE 'Above 1000' END AS cost_range,
           count(*) AS total_products
    FROM dim_products GROUP BY ALL"""


def _segment_counts_sql(threshold_segment: str) -> str:
    return f"""
    SELECT {segment_sql("spend", threshold_segment)} AS customer_segment, count(*) AS total_customers
    FROM (SELECT {_SALES} AS spend, {LIFESPAN} AS lifespan
          FROM fact_sales JOIN dim_customers USING (customer_key) GROUP BY customer_key)
    GROUP BY ALL"""


CUSTOMER_SEGMENTS = _segment_counts_sql("New")
CORRECTED_CUSTOMER_SEGMENTS = _segment_counts_sql("Regular")

_SHARED_METRICS = f"""
    count(order_number) AS order_lines, count(DISTINCT order_number) AS orders, {_SALES} AS total_sales,
    {_UNITS} AS units, max(order_date) AS last_order_date, {LIFESPAN} AS lifespan,
    {months_between_sql("max(order_date)", _AS_OF_DATE)} AS recency"""

_CUSTOMERS = f"""(
    SELECT customer_key, customer_number, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
           {_age_sql("birthdate")} AS age, count(product_key) AS product_lines,
           count(DISTINCT product_key) AS products, {_SHARED_METRICS}
    FROM {_DATED_LINES} JOIN dim_customers USING (customer_key) GROUP BY 1, 2, 3, 4)"""

_PRODUCTS = f"""(
    SELECT product_key, product_name, category, subcategory, cost,
           count(DISTINCT customer_key) AS total_customers, {_SHARED_METRICS}
    FROM {_DATED_LINES} JOIN dim_products USING (product_key) GROUP BY 1, 2, 3, 4, 5)"""

_SALES_PER_LINE = "(total_sales // nullif(order_lines, 0))::DECIMAL(20, 2)"
_SALES_PER_ORDER = rounded_divide_sql("total_sales", "orders")
_SALES_PER_MONTH = rounded_divide_sql("total_sales", "lifespan")


def _coalesce_with_total_sql(average_expr: str) -> str:
    return f"coalesce({average_expr}, total_sales::DECIMAL(20, 2))"


def _customer_report_sql(
    thirties_label: str,
    threshold_segment: str,
    orders_col: str,
    products_col: str,
    average_expr: str,
) -> str:
    return f"""
    SELECT customer_key, customer_number, customer_name, age, {_age_group_sql(thirties_label)} AS age_group,
           {segment_sql("total_sales", threshold_segment)} AS customer_segment, {orders_col} AS total_orders, total_sales,
           units AS total_quantity_purchased, {products_col} AS total_products, last_order_date, recency, lifespan,
           {_coalesce_with_total_sql(average_expr)} AS avg_order_value, {_coalesce_with_total_sql(_SALES_PER_MONTH)} AS avg_monthly_spend
    FROM {_CUSTOMERS}"""


def _product_report_sql(orders_col: str, average_expr: str) -> str:
    return f"""
    SELECT product_key, product_name, category, subcategory, cost, {orders_col} AS total_orders, total_sales,
           CASE WHEN total_sales IS NULL OR total_sales < 10000 THEN 'Low Performer'
                WHEN total_sales <= 50000 THEN 'Mid Range' ELSE 'High Performer' END AS product_segment,
           units AS total_quantity_sold, total_customers, lifespan, last_order_date, recency,
           {_coalesce_with_total_sql(average_expr)} AS avg_order_revenue, {_coalesce_with_total_sql(_SALES_PER_MONTH)} AS avg_monthly_revenue
    FROM {_PRODUCTS}"""


_WITH_DEDUPLICATED_DIMENSIONS = f"""
    WITH dim_customers AS (
            SELECT DISTINCT ON (customer_key, customer_number, concat(first_name, ' ', last_name),
                                {_age_sql("birthdate")}) *
            FROM main.dim_customers),
         dim_products AS (
            SELECT DISTINCT product_key, product_name, category, subcategory, cost FROM main.dim_products)"""

CUSTOMER_REPORT = _customer_report_sql(
    "50 and Above", "New", "order_lines", "product_lines", _SALES_PER_LINE
)
CORRECTED_CUSTOMER_REPORT = _WITH_DEDUPLICATED_DIMENSIONS + _customer_report_sql(
    "30-39", "Regular", "orders", "products", _SALES_PER_ORDER
)
PRODUCT_REPORT = _product_report_sql("order_lines", _SALES_PER_LINE)
CORRECTED_PRODUCT_REPORT = _WITH_DEDUPLICATED_DIMENSIONS + _product_report_sql(
    "orders", _SALES_PER_ORDER
)

CUSTOMER_SUMMARY = f"""
    SELECT customer_key, customer_number, customer_name, age, order_lines AS total_orders, total_sales,
           units AS total_quantity_purchased, product_lines AS total_products, last_order_date, lifespan,
           {_SALES_PER_LINE} AS avg_order_value, {_SALES_PER_MONTH} AS avg_monthly_spend, orders AS distinct_orders,
           products AS distinct_products, {_SALES_PER_ORDER} AS sales_per_order
    FROM {_CUSTOMERS}"""

PRODUCT_SUMMARY = f"""
    SELECT product_key, product_name, category, subcategory, cost, order_lines AS total_orders, total_sales,
           units AS total_quantity_sold, total_customers, last_order_date, lifespan,
           {_SALES_PER_LINE} AS avg_order_revenue, {_SALES_PER_MONTH} AS avg_monthly_revenue, orders AS distinct_orders,
           {_SALES_PER_ORDER} AS sales_per_order
    FROM {_PRODUCTS}"""

SEGMENT_BY_AGE = f"""
    SELECT {segment_sql("spend", "Regular")} AS customer_segment, {_age_group_sql("30-39")} AS age_group,
           count(*) AS total_customers, sum(spend)::BIGINT AS total_sales
    FROM (SELECT customer_key, coalesce({_SALES}, 0) AS spend, {LIFESPAN} AS lifespan FROM {_DATED_LINES} GROUP BY 1)
    JOIN (SELECT customer_key, {_age_sql("min(birthdate)")} AS age FROM dim_customers GROUP BY 1) USING (customer_key)
    GROUP BY ALL"""

VIP_ATTAINMENT = f"""
    SELECT DISTINCT ON (customer_key)
           customer_key, first_order_date, order_date AS vip_date, spend_at_vip, total_sales
    FROM (SELECT customer_key, order_date, min(order_date) OVER customer AS first_order_date,
                 (sum(sales_amount) OVER (customer ORDER BY order_date))::BIGINT AS spend_at_vip,
                 (sum(sales_amount) OVER customer)::BIGINT AS total_sales
          FROM {_DATED_LINES} WHERE customer_key IS NOT NULL WINDOW customer AS (PARTITION BY customer_key))
    WHERE {months_between_sql("first_order_date", "order_date")} >= 12 AND spend_at_vip > 5000
    ORDER BY customer_key, order_date"""

COHORT_RETENTION = f"""
    WITH starts AS (
        SELECT customer_key, date_trunc('month', min(order_date)) AS cohort,
               count(*) OVER (PARTITION BY cohort) AS cohort_size
        FROM {_DATED_LINES} WHERE customer_key IS NOT NULL GROUP BY 1)
    SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, order_date)::INT AS month_offset,
           count(DISTINCT customer_key) AS active_customers, cohort_size,
           active_customers / cohort_size AS retention, {_SALES} AS total_sales
    FROM {_DATED_LINES} JOIN starts USING (customer_key) GROUP BY 1, 2, 4"""

PRODUCT_PARETO = f"""
    SELECT *, rank() OVER best AS sales_rank, (sum(total_sales) OVER best)::BIGINT AS running_sales,
           {safe_divide_sql("running_sales", "sum(total_sales) OVER ()")} AS running_share
    FROM (SELECT product_key, coalesce({_SALES}, 0) AS total_sales
          FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1)
    WINDOW best AS (ORDER BY total_sales DESC)"""

STAR_AUDIT = """
    SELECT 'null_order_date' AS check_name, count(*) - count(order_date) AS violations FROM fact_sales
    UNION ALL SELECT 'repeated_line', count(*) FROM (FROM fact_sales EXCEPT ALL SELECT DISTINCT * FROM fact_sales)
""" + "".join(
    f"""
    UNION ALL SELECT 'repeated_{key}', count(*) - count(DISTINCT {key}) FROM {dimension}
    UNION ALL SELECT 'null_{key}', count(*) - count({key}) FROM fact_sales
    UNION ALL SELECT 'unknown_{key}', count({key}) FROM fact_sales ANTI JOIN {dimension} USING ({key})"""
    for dimension, key in [
        ("dim_customers", "customer_key"),
        ("dim_products", "product_key"),
    ]
)

BI_EXTRACT = f"""
    SELECT grouping(order_year) = 1 AS all_years, grouping(category) = 1 AS all_categories,
           grouping(country) = 1 AS all_countries, order_year, category, country, count(*) AS line_count,
           {_SALES} AS total_sales, {_UNITS} AS total_quantity, count(DISTINCT customer_key) AS total_customers
    FROM (SELECT *, year(order_date)::INT AS order_year FROM fact_sales)
    JOIN dim_products USING (product_key) JOIN dim_customers USING (customer_key)
    GROUP BY CUBE (order_year, category, country) HAVING line_count > 0"""

EXACT_PERIOD_COUNTS = f"""
    SELECT period, count(*) AS line_count, count(DISTINCT customer_key) AS customers,
           count(DISTINCT order_number) AS orders
    FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
          FROM {_DATED_LINES})
    GROUP BY ALL"""

CUSTOMER_BEHAVIOUR = f"""
    SELECT customer_key, ({_AS_OF_DATE} - max(order_date))::INT AS recency_days, count(DISTINCT order_number) AS orders,
           coalesce({_SALES}, 0) AS total_sales
    FROM {_DATED_LINES} WHERE customer_key IS NOT NULL GROUP BY 1"""

BASKETS = f"""
    SELECT year(order_date) >= 2024 AS is_later, customer_key, list(product_key) AS products
    FROM {_DATED_LINES} WHERE customer_key IS NOT NULL AND product_key IS NOT NULL GROUP BY ALL"""

_CSV_FIELD = '("([^"]|"")*"|[^",]*)'
_CSV_LINES = f"""(
    SELECT *, regexp_full_match(line_text, '{_CSV_FIELD}(,{_CSV_FIELD})*') AS well_quoted,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD}', 1)] AS texts
    FROM export_lines WHERE line_no <> 1)"""


def parsed_lines_sql(table: str) -> str:
    select_exprs, error_cases = [], []
    for position, field in enumerate(SCHEMAS[table], start=1):
        raw_value = f"texts[{position}]"
        data_type = field.dataType.simpleString()
        typed_value = f"try_cast({raw_value} AS {data_type})"
        reason, is_valid = {
            "string": ("length", f"length({raw_value}) <= 50"),
            "date": (
                "date",
                rf"regexp_full_match({raw_value}, '\d{{4}}-\d\d-\d\d') AND year({typed_value}) > 0",
            ),
        }.get(
            data_type,
            (
                "integer",
                rf"regexp_full_match({raw_value}, '[-+]?\d+') AND {typed_value} IS NOT NULL",
            ),
        )
        select_exprs.append(f"{typed_value} AS {field.name}")
        error_cases.append(
            f"WHEN {raw_value} IS NOT NULL AND ({is_valid}) IS NOT TRUE THEN ['{reason}', '{field.name}']"
        )
    return f"""(
    SELECT line_id, file_name, line_no, {", ".join(select_exprs)},
           CASE WHEN NOT well_quoted THEN ['quoting'] WHEN len(texts) <> {len(select_exprs)} THEN ['field_count']
                {" ".join(error_cases)} END AS fault
    FROM {_CSV_LINES} WHERE target_table = '{table}')"""


def _valid_rows_sql(table: str) -> str:
    return f"SELECT {', '.join(SCHEMAS[table].names)} FROM {parsed_lines_sql(table)} WHERE fault IS NULL"


CSV_LOAD = _valid_rows_sql("fact_sales")
LOADED_CUSTOMERS = _valid_rows_sql("dim_customers")
LOADED_PRODUCTS = _valid_rows_sql("dim_products")

CSV_REJECTS = f"""
    SELECT line_id, file_name, line_no, 'table' AS reason, NULL::TEXT AS column_name
    FROM export_lines WHERE line_no <> 1 AND target_table NOT IN {STAR_TABLES}
""" + "".join(
    f"""
    UNION ALL SELECT line_id, file_name, line_no, fault[1], fault[2]
    FROM {parsed_lines_sql(table)} WHERE fault IS NOT NULL""" for table in STAR_TABLES
)

FULL_RELOAD = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count,
           if('{field.dataType.simpleString()}' = 'string', coalesce(sum(length({field.name}::TEXT)), 0), NULL)::BIGINT
               AS total_chars
    FROM {table}""" for table in STAR_TABLES for field in SCHEMAS[table])

CUSTOMER_UPSERT = f"""
    WITH updates AS (
        SELECT {", ".join(SCHEMAS["dim_customers"].names)} FROM {parsed_lines_sql("dim_customers")}
        WHERE fault IS NULL AND customer_key IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_key))
    SELECT *, 'kept' AS merge_action FROM dim_customers ANTI JOIN updates USING (customer_key)
    UNION ALL SELECT *, 'updated' FROM updates SEMI JOIN dim_customers USING (customer_key)
    UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN dim_customers USING (customer_key)"""

ORDER_MERGE = f"""
    WITH incoming AS ({CSV_LOAD} AND order_number IS NOT NULL)
    SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS line_count,
           sum(is_new)::BIGINT AS merged_lines, {_SALES} AS total_sales
    FROM (SELECT *, 0 AS is_new FROM fact_sales ANTI JOIN incoming USING (order_number)
          UNION ALL SELECT *, 1 FROM incoming)
    GROUP BY ALL"""

_WITH_LOADED_TABLES = "WITH " + ", ".join(
    f"{table} AS MATERIALIZED ({_valid_rows_sql(table)})" for table in STAR_TABLES
)

WAREHOUSE_RUN = _WITH_LOADED_TABLES + " UNION ALL ".join(
    f" SELECT '{name}' AS output_name, count(*) AS row_count, sum({sales_expr})::BIGINT AS sales_total FROM ({query})"
    for name, query, sales_expr in [
        ("dim_customers", "FROM dim_customers", "NULL::INT"),
        ("dim_products", "FROM dim_products", "NULL::INT"),
        ("fact_sales", "FROM fact_sales", "sales_amount"),
        ("sales_by_month", BY_MONTH, "total_sales"),
        ("sales_running_total", RUNNING_TOTAL, "total_sales"),
        ("sales_product_yoy", PRODUCT_YOY, "current_sales"),
        ("sales_category_share", CATEGORY_SHARE, "total_sales"),
        ("sales_cost_bands", COST_BANDS, "NULL::INT"),
        ("sales_customer_segments", CUSTOMER_SEGMENTS, "NULL::INT"),
        ("sales_customer_report", CUSTOMER_REPORT, "total_sales"),
        ("sales_product_report", PRODUCT_REPORT, "total_sales"),
    ]
)

PUBLISHED_STAR = " UNION ALL ".join(
    f" SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in STAR_TABLES
)
LOADED_COUNTS = _WITH_LOADED_TABLES + PUBLISHED_STAR

BOUGHT_TOGETHER = """
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
        FROM (SELECT DISTINCT order_number, product_key FROM fact_sales
              WHERE order_number IS NOT NULL AND product_key IS NOT NULL))
    SELECT a.product_key AS product_key_a, b.product_key AS product_key_b, count(*) AS orders_together,
           a.orders AS orders_a, b.orders AS orders_b,
           count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
           count(*) * (SELECT count(DISTINCT order_number) FROM items) / (a.orders * b.orders) AS lift
    FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_key < b.product_key
    GROUP BY a.product_key, b.product_key, a.orders, b.orders HAVING count(*) >= 2"""

SHIPPING_BACKLOG = f"""
    WITH days AS (
        SELECT unnest(generate_series(min(order_date), {_AS_OF_DATE}, INTERVAL 1 DAY))::DATE AS backlog_date
        FROM fact_sales)
    SELECT backlog_date, count(DISTINCT order_number) AS open_orders, count(order_date) AS open_lines,
           coalesce({_SALES}, 0) AS open_sales, count(*) FILTER (backlog_date > due_date) AS overdue_lines,
           coalesce(sum(sales_amount) FILTER (backlog_date > due_date), 0)::BIGINT AS overdue_sales
    FROM days LEFT JOIN fact_sales
         ON order_date <= backlog_date AND backlog_date < coalesce(shipping_date, DATE 'infinity')
    GROUP BY backlog_date"""

ALL_LINES = "FROM fact_sales"
UNDATED_LINES = "FROM fact_sales WHERE order_date IS NULL"
LINE_VALUES = "SELECT order_date, sales_amount, quantity::BIGINT * price AS list_value FROM fact_sales"

MISBILLED_LINES = """
    SELECT order_number, product_key, sales_amount - quantity::BIGINT * price AS overcharge,
           sales_amount::BIGINT // nullif(quantity, 0) AS charged_price
    FROM fact_sales WHERE overcharge <> 0"""

ENRICHED_LINES = """
    SELECT order_number, category, country, sales_amount, count(*) AS listings
    FROM (SELECT *, row_number() OVER () AS line FROM fact_sales)
    JOIN dim_products USING (product_key) JOIN dim_customers USING (customer_key)
    GROUP BY line, order_number, category, country, sales_amount"""

COMPLETENESS = "SELECT count(*) AS line_count, count(COLUMNS(*)) FROM fact_sales"

YEARLY_CUSTOMER_COUNTS = f"""
    SELECT year(order_date)::INT AS order_year, count(*) AS line_count, count(DISTINCT customer_key) AS customers
    FROM {_DATED_LINES} GROUP BY ALL"""

YEARLY_REVENUE = f"""
    SELECT year(order_date)::INT AS order_year, {_SALES} AS total_sales,
           sum(quantity::BIGINT * price)::BIGINT AS list_value
    FROM fact_sales GROUP BY ALL"""

YEAR_SHARES = f"""
    SELECT order_year, total_sales,
           {rounded_divide_sql("100 * total_sales", f"SELECT {_SALES} FROM fact_sales")} AS percentage
    FROM ({YEARLY_REVENUE})"""

ABOVE_AVERAGE_YEARS = f"""
    SELECT year(order_date)::INT AS year, {_SALES} AS sales FROM {_DATED_LINES} GROUP BY 1
    QUALIFY sales > avg(sales) OVER ()"""

CALENDAR_COVERAGE = """
    SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, count(*) AS line_count
    FROM fact_sales GROUP BY ALL"""

MONTHLY_SALES = f"SELECT strftime(order_date, '%Y-%m') AS month, {_SALES} AS total_sales FROM {_DATED_LINES} GROUP BY ALL"
MONTHLY_CHANGE = f"SELECT *, total_sales - lag(total_sales) OVER (ORDER BY month) AS change FROM ({MONTHLY_SALES})"
RUNNING_MONTHLY_AVERAGE = f"SELECT *, avg(total_sales) OVER (ORDER BY month) AS average FROM ({MONTHLY_SALES})"

RUNNING_SPEND = f"""
    SELECT DISTINCT customer_key, order_date,
           (sum(sales_amount) OVER (PARTITION BY customer_key ORDER BY order_date))::BIGINT AS spend
    FROM {_DATED_LINES}"""

SALES_TO_DATE = f"""
    SELECT order_date, order_number, {_SALES} AS sales,
           coalesce(sum(sales) OVER (ORDER BY order_date, order_number NULLS FIRST), 0)::BIGINT AS sales_to_date
    FROM {_DATED_LINES} GROUP BY 1, 2"""

ORDER_DATE_RANGES = """
    SELECT product_key, min(order_date) AS first_day, max(order_date) AS last_day FROM fact_sales GROUP BY 1"""

PRODUCT_LIFESPANS = (
    f"SELECT product_key, {LIFESPAN} AS months FROM fact_sales GROUP BY 1"
)
MEAN_PRICES = "SELECT product_key, avg(price) AS mean_price FROM fact_sales GROUP BY 1"
REALISED_PRICES = f"SELECT product_key, {rounded_divide_sql(_SALES, _UNITS)} AS realised_price FROM fact_sales GROUP BY 1"

YEARLY_UNITS = f"""
    SELECT product_key, year(order_date)::INT AS order_year, {_UNITS} AS units,
           avg(units) OVER (PARTITION BY product_key) AS mean_units
    FROM {_DATED_LINES} GROUP BY 1, 2"""

PRODUCTS_IN_COST_RANGE = "SELECT product_key, product_name, cost FROM dim_products WHERE cost >= 100 AND cost <= 500"
CUSTOMER_MIX = (
    "SELECT country, gender, count(*) AS customers FROM dim_customers GROUP BY ALL"
)

CUSTOMER_NAMES = """
    SELECT customer_key, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name
    FROM dim_customers"""

CUSTOMER_AGES = (
    f"SELECT customer_key, birthdate, {_age_sql('birthdate')} AS age FROM dim_customers"
)

VIP_CUSTOMERS = f"""
    SELECT customer_key, customer_name, total_sales, recency FROM ({CUSTOMER_REPORT}) WHERE customer_segment = 'VIP'"""
