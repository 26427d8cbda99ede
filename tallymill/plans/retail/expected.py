"""Expected retail results in DuckDB SQL, with a separate query for each panel and slicer selection."""

from tallymill.plans.expected import safe_divide_sql, trimmed

_TEXT_COLUMNS = ("customer", "state", "category", "product")
_CLEAN_TEXT_COLUMNS = ", ".join(
    f"nullif({trimmed(name)}, '') AS {name}" for name in _TEXT_COLUMNS
)
_ORDERS = f"(SELECT DISTINCT ON (order_line_id) * REPLACE ({_CLEAN_TEXT_COLUMNS}) FROM retail_orders)"
_SALES = "sum(sales)::DECIMAL(20, 2)"
_PROFIT = "sum(profit)::DECIMAL(22, 4)"

_LABELS = {
    "category": "category",
    "product": "product",
    "state": "state",
    "year": "strftime(order_date, '%Y')",
    "month": "strftime(order_date, '%Y-%m')",
}
_SELECTIONS = {
    "all": "true",
    "furniture_technology": "category IN ('Furniture', 'Technology')",
}


def _panel_sql(panel: str, selection: str = "all") -> str:
    return f"""(
    SELECT '{selection}' AS selection, '{panel}' AS panel, {_LABELS[panel]} AS label, {_SALES} AS total_sales,
           {_PROFIT} AS total_profit, count(DISTINCT customer) AS customers,
           {safe_divide_sql("total_sales", "sum(total_sales) OVER ()")} AS sales_share
    FROM {_ORDERS} WHERE {_SELECTIONS[selection]} GROUP BY 3)"""


DASHBOARD = " UNION ALL ".join(
    _panel_sql(panel, selection) for selection in _SELECTIONS for panel in _LABELS
)

BY_PRODUCT = f"SELECT label AS product, total_sales FROM {_panel_sql('product')}"
BY_YEAR = f"SELECT label AS year, total_sales FROM {_panel_sql('year')}"
BY_MONTH = f"SELECT label AS month, total_sales FROM {_panel_sql('month')}"
BY_STATE = f"SELECT label AS state, total_sales, sales_share FROM {_panel_sql('state')}"
CUSTOMERS_BY_YEAR = f"SELECT label AS year, customers FROM {_panel_sql('year')}"
FILTERED_ORDERS = f"FROM {_ORDERS} WHERE {_SELECTIONS['furniture_technology']}"

TOP_CUSTOMERS = f"""
    SELECT customer, {_PROFIT} AS total_profit, {_SALES} AS total_sales,
           (row_number() OVER (ORDER BY total_profit DESC NULLS LAST, customer))::INT AS profit_rank
    FROM {_ORDERS} WHERE customer IS NOT NULL GROUP BY 1 QUALIFY profit_rank <= 10"""

_YEAR_COLUMNS = ", ".join(
    f"sum(if(year(order_date) = {year}, sales, NULL))::DECIMAL(20, 2) AS sales_{year}"
    for year in range(2014, 2018)
)

STATE_YEAR_PIVOT = f"""
    SELECT grouping(state) = 1 AS is_total, state, {_YEAR_COLUMNS},
           sum(if(year(order_date) BETWEEN 2014 AND 2017, NULL, sales))::DECIMAL(20, 2) AS sales_other,
           {_SALES} AS sales_all
    FROM {_ORDERS} GROUP BY ROLLUP (state)"""

_QUARTER_COLUMNS = ", ".join(
    f"sum(if(quarter(order_date) = {quarter}, profit, NULL))::DECIMAL(24, 4) AS q{quarter}"
    for quarter in range(1, 5)
)

CATEGORY_QUARTER_PIVOT = f"""
    SELECT grouping(category) = 1 AS is_total, category, {_QUARTER_COLUMNS},
           (sum(profit) FILTER (order_date IS NULL))::DECIMAL(24, 4) AS undated,
           sum(profit)::DECIMAL(24, 4) AS whole_year
    FROM {_ORDERS} GROUP BY ROLLUP (category)"""

_SELECTED_ORDERS = f"""
    (SELECT unnest(['Furniture', 'Office Supplies', 'Technology', 'Furniture+Office Supplies', 'Furniture+Technology',
                    'Office Supplies+Technology', 'Furniture+Office Supplies+Technology']) AS selection)
    JOIN {_ORDERS} ON list_contains(string_split(selection, '+'), category)"""

SLICER_RANKINGS = f"""
    SELECT selection,
           (row_number() OVER (PARTITION BY selection ORDER BY sum(profit) DESC NULLS LAST, customer))::INT
               AS profit_rank,
           customer, {_PROFIT} AS total_profit, {_SALES} AS total_sales
    FROM (FROM {_SELECTED_ORDERS} UNION ALL SELECT 'all', * FROM {_ORDERS})
    WHERE customer IS NOT NULL GROUP BY selection, customer QUALIFY profit_rank <= 10"""

SLICER_CUBE = f"""
    SELECT selection, year(order_date)::INT AS order_year, {_SALES} AS total_sales,
           count(DISTINCT customer) AS customers
    FROM {_SELECTED_ORDERS}
    WHERE order_date IS NOT NULL GROUP BY 1, 2"""
