"""DuckDB reference queries for the expected coffee shop results. Each panel uses a separate query."""

from tallymill.functions.dates import WEEKDAYS
from tallymill.plans.expected import safe_divide_sql

_DEDUPLICATED_LINES = "(SELECT DISTINCT * EXCLUDE (received_at) FROM cafe_sales)"
_TOTAL_SALES = "sum(quantity * unit_price::DECIMAL(24, 2))::DECIMAL(20, 2)"

METRICS = f"""count(*) AS orders, count(DISTINCT transaction_id) AS footfall, sum(quantity)::BIGINT AS units,
    {_TOTAL_SALES} AS total_sales"""

_LABELS = {
    "total": "NULL::TEXT",
    "category": "product_category",
    "size": "size",
    "product": "product",
    "store": "store_location",
    "hour": "strftime(sold_at, '%H')",
    "weekday": "dayname(sold_at)",
    "day_type": "['weekday', 'weekend'][1 + (isodow(sold_at) > 5)::INT]",
    "month": "strftime(sold_at, '%Y-%m')",
}
_SELECTIONS = {
    "all": "true",
    "spring_weekends": "month(sold_at) BETWEEN 3 AND 5 AND isodow(sold_at) > 5",
}


def _build_panel_sql(panel: str, selection: str = "all") -> str:
    return f"""(
    SELECT '{selection}' AS selection, '{panel}' AS panel, label, {METRICS},
           {safe_divide_sql("total_sales", "footfall")} AS avg_bill, {safe_divide_sql("units", "footfall")} AS avg_units,
           {safe_divide_sql("total_sales", "sum(total_sales) OVER ()")} AS sales_share,
           {safe_divide_sql("orders", "sum(orders) OVER ()")} AS order_share
    FROM (SELECT *, {_LABELS[panel]} AS label FROM {_DEDUPLICATED_LINES} WHERE {_SELECTIONS[selection]}) GROUP BY label)"""


DASHBOARD = " UNION ALL ".join(
    _build_panel_sql(panel, selection) for selection in _SELECTIONS for panel in _LABELS
)

KEY_METRICS = f"SELECT total_sales, footfall, avg_bill, avg_units FROM {_build_panel_sql('total')}"
BY_HOUR = f"SELECT label AS hour, units FROM {_build_panel_sql('hour')}"
CATEGORY_SHARE = f"SELECT label AS product_category, total_sales, sales_share FROM {_build_panel_sql('category')}"
SIZE_SHARE = (
    f"SELECT label AS size, orders, order_share FROM {_build_panel_sql('size')}"
)
BY_STORE = f"SELECT label AS store_location, footfall, total_sales FROM {_build_panel_sql('store')}"
BY_WEEKDAY = f"SELECT label AS weekday, orders, label LIKE 'S%' AS is_weekend FROM {_build_panel_sql('weekday')}"
BY_MONTH = (
    f"SELECT label AS month, orders, total_sales FROM {_build_panel_sql('month')}"
)

TOP_PRODUCTS = f"""
    SELECT product, {_TOTAL_SALES} AS total_sales,
           (row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product NULLS LAST))::INT AS sales_rank
    FROM {_DEDUPLICATED_LINES} GROUP BY 1 QUALIFY sales_rank <= 5"""

_DAY_COLUMNS = ", ".join(
    f"(sum(quantity) FILTER (dayname(sold_at) = '{day}'))::BIGINT AS {day.lower()}"
    for day in WEEKDAYS
)

HOUR_WEEKDAY_PIVOT = f"""
    SELECT store_location, hour(sold_at)::INT AS hour_of_day, {_DAY_COLUMNS}, sum(quantity)::BIGINT AS all_days
    FROM {_DEDUPLICATED_LINES} WHERE sold_at IS NOT NULL GROUP BY 1, 2"""

ACTUAL_DAILY_UNITS = f"""
    SELECT store_location, sale_date, coalesce(sum(quantity), 0)::BIGINT AS actual_units
    FROM (SELECT store_location, DATE '2024-06-03' + unnest(range(28))::INT AS sale_date
          FROM cafe_sales WHERE sold_at < '2024-06-03' AND store_location IS NOT NULL GROUP BY 1)
    LEFT JOIN (SELECT *, sold_at::DATE AS sale_date FROM {_DEDUPLICATED_LINES}) USING (store_location, sale_date)
    GROUP BY ALL"""

MEAN_DAILY_UNITS = f"""
    SELECT store_location, sum(quantity) / (DATE '2024-06-03' - min(sold_at)::DATE) AS units
    FROM {_DEDUPLICATED_LINES} WHERE sold_at < '2024-06-03' GROUP BY 1"""

SLICER_RANKINGS = f"""
    WITH selected AS (
            FROM {_DEDUPLICATED_LINES}, unnest([strftime(sold_at, '%Y-%m'), 'all']) months(sale_month),
                 unnest([dayname(sold_at), 'all']) days(weekday)
            WHERE sale_month IS NOT NULL AND weekday IS NOT NULL),
         figures AS (SELECT sale_month, weekday, {METRICS} FROM selected GROUP BY ALL),
         products AS (SELECT sale_month, weekday, product, {_TOTAL_SALES} AS product_sales FROM selected GROUP BY ALL)
    SELECT sale_month, weekday, (row_number() OVER best_first)::INT AS sales_rank, product, product_sales, total_sales,
           footfall, {safe_divide_sql("total_sales", "footfall")} AS avg_bill, {safe_divide_sql("units", "footfall")} AS avg_units
    FROM products JOIN figures USING (sale_month, weekday)
    WINDOW best_first AS (PARTITION BY sale_month, weekday ORDER BY product_sales DESC NULLS LAST, product NULLS LAST)
    QUALIFY sales_rank <= 5"""
