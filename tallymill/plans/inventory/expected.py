"""DuckDB reference queries for the expected grocery inventory results."""

from tallymill.plans.expected import folded, rounded_divide_sql

_RULES = {
    "null_name": "name IS NULL",
    "long_name": "length(name) > 150",
    "long_category": "length(category) > 120",
    "price_range": "greatest(abs(mrp::BIGINT), abs(discounted_selling_price::BIGINT)) > 999999",
    "discount_range": "abs(discount_percent::BIGINT) > 999",
}
_ZERO_PRICE = "0 IN (mrp, discounted_selling_price)"

SKU_IDS = "SELECT row_number() OVER (ORDER BY source_row) AS sku_id, source_row FROM inventory_raw"

STAGED = f"""
    SELECT sku_id, category, name, mrp::DECIMAL(8, 2) AS mrp, discount_percent::DECIMAL(5, 2) AS discount_percent,
           available_quantity, discounted_selling_price::DECIMAL(8, 2) AS discounted_selling_price,
           weight_in_gms, out_of_stock, quantity
    FROM inventory_raw JOIN ({SKU_IDS}) USING (source_row) WHERE ({" OR ".join(_RULES.values())}) IS NOT TRUE"""

# Materialize the CTE to prevent DuckDB from casting values that the validation rules would reject.
_STAGED = f"(WITH staged AS MATERIALIZED ({STAGED} OFFSET 0) FROM staged)"

TYPED = f"SELECT * EXCLUDE (sku_id) FROM {_STAGED}"
NULL_QUANTITIES = f"FROM {_STAGED} WHERE quantity IS NULL"
ZERO_PRICES = f"FROM {_STAGED} WHERE {_ZERO_PRICE}"
WITHOUT_INVALID = f"FROM {_STAGED} WHERE ({_ZERO_PRICE}) IS NOT TRUE"

CLEAN = f"""
    SELECT * REPLACE ((mrp * 0.01)::DECIMAL(8, 2) AS mrp,
                      (discounted_selling_price * 0.01)::DECIMAL(8, 2) AS discounted_selling_price)
    FROM ({WITHOUT_INVALID})"""

AUDIT = " UNION ALL ".join(
    f"SELECT source_row, '{issue}' AS issue, name FROM inventory_raw WHERE {condition}"
    for issue, condition in {
        "null_quantity": "quantity IS NULL",
        "zero_price": _ZERO_PRICE,
        **_RULES,
    }.items()
)

VALUE_COUNTS = """
    SELECT 'category' AS field, category AS value, count(*) AS total FROM inventory_raw GROUP BY 2
    UNION ALL SELECT 'out_of_stock', upper(out_of_stock), count(*) FROM inventory_raw GROUP BY 2"""

REPEATED_NAMES = "SELECT name, count(*) AS number_of_repetitions FROM inventory_raw GROUP BY 1 HAVING count(name) >= 2"

_OFFERS = f"SELECT name, mrp, discount_percent FROM ({CLEAN}) GROUP BY ALL"
TOP_DISCOUNTS = f"{_OFFERS} ORDER BY 3 DESC NULLS LAST, 1, 2 NULLS LAST LIMIT 10"
PREMIUM_LOW_DISCOUNT = f"{_OFFERS} HAVING mrp > 500 AND discount_percent < 10"
OUT_OF_STOCK = f"SELECT DISTINCT name, mrp, 'TRUE' AS out_of_stock FROM ({CLEAN}) WHERE lower(out_of_stock) = 'true'"

TOP_DISCOUNT_CATEGORIES = f"""
    SELECT category, {rounded_divide_sql("sum(discount_percent)", "count(discount_percent)")}::DECIMAL(5, 2)
               AS average_discount_percentage
    FROM ({CLEAN}) GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 5"""

PRICE_PER_GRAM = f"""
    SELECT DISTINCT name, discounted_selling_price, weight_in_gms,
           {rounded_divide_sql("100 * discounted_selling_price", "100 * weight_in_gms::BIGINT")}::DECIMAL(8, 2)
               AS price_per_gram
    FROM ({CLEAN}) WHERE weight_in_gms >= 100"""

WEIGHT_BANDS = f"""
    SELECT name, weight_in_gms,
           CASE WHEN weight_in_gms <= 1000 THEN 'Low' WHEN weight_in_gms <= 5000 THEN 'Medium' ELSE 'Bulk' END
               AS weight_category
    FROM ({CLEAN})"""

COLLATED_RUN = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, min(raw.{field}) AS value, count(DISTINCT raw.{field}) AS spellings,
           count(*) AS listings, sum(kept.discounted_selling_price)::DECIMAL(20, 2) AS estimated_revenue,
           sum(kept.weight_in_gms::BIGINT * kept.available_quantity)::BIGINT AS stock_weight
    FROM inventory_raw raw JOIN ({SKU_IDS}) USING (source_row) LEFT JOIN ({CLEAN}) kept USING (sku_id)
    GROUP BY {folded(f"raw.{field}")} HAVING {condition}"""
    for field, condition in [("category", "true"), ("name", "count(raw.name) > 1")]
)

REPORT_RUN = f"""
    SELECT category, sum(discounted_selling_price)::DECIMAL(20, 2) AS estimated_revenue,
           sum(discounted_selling_price::DECIMAL(20, 2) * available_quantity)::DECIMAL(28, 2) AS stock_value,
           sum(weight_in_gms::BIGINT * available_quantity)::BIGINT AS weight_per_category
    FROM ({CLEAN}) GROUP BY 1"""

REVENUE = f"SELECT * EXCLUDE (weight_per_category) FROM ({REPORT_RUN})"
STOCK_WEIGHT = f"SELECT category, weight_per_category FROM ({REPORT_RUN})"

WORKING_COPY = "FROM inventory_raw"
CATEGORIES = f"SELECT category FROM {_STAGED} GROUP BY 1"
STOCK_COUNTS = f"SELECT upper(out_of_stock) AS out_of_stock, count(*) AS total FROM {_STAGED} GROUP BY 1"

CONSTRAINT_VIOLATIONS = """
    SELECT 'null_key' AS rule, count(*) - count(source_row) AS violations FROM inventory_raw
    UNION ALL SELECT 'repeated_key', count(source_row) - count(DISTINCT source_row) FROM inventory_raw
""" + "".join(
    f" UNION ALL SELECT '{rule}', count(*) FROM inventory_raw WHERE {expr}"
    for rule, expr in _RULES.items()
)

WITH_CORRECTED_STOCK = """
    SELECT * REPLACE (0 AS available_quantity, 'TRUE' AS out_of_stock) FROM inventory_raw WHERE available_quantity < 0
    UNION ALL FROM inventory_raw WHERE coalesce(available_quantity, 0) >= 0"""

STOCK_LEVELS = """
    SELECT source_row, available_quantity,
           coalesce(['none', 'low', 'ample'][1 + (available_quantity > 0)::INT + (available_quantity > 5)::INT],
                    'unknown') AS stock_level
    FROM inventory_raw"""

CROSS_LISTED_NAMES = """
    SELECT name, count(DISTINCT category) AS categories FROM inventory_raw GROUP BY 1
    HAVING min(category) < max(category)"""

PRICE_PER_PIECE = f"""
    SELECT name, quantity, {rounded_divide_sql("100 * discounted_selling_price", "100 * quantity::BIGINT")} AS price_per_piece
    FROM ({CLEAN})"""
