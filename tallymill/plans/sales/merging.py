"""Incrementally update stored tables from a partial export.

Each merge writes a new version of its target and is idempotent, so an interrupted run can
safely be restarted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit, trunc

from tallymill.functions.dates import month_key
from tallymill.operators.cleaning import update_where
from tallymill.operators.merging import latest_per_key, upsert_by_key
from tallymill.plans.sales.loading import bad_lines, filter_valid_lines, parse_export
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.scratch import materialize
from tallymill.sources.store import TableStore


def upsert_customers(
    customers: DataFrame, export: DataFrame, store: TableStore
) -> DataFrame:
    """Upsert each customer's latest exported line, replacing all stored rows with that customer key.

    ``customers`` seeds the stored dimension. Returns the merged table with a ``merge_action`` of
    ``inserted``, ``updated`` or ``kept``, which is relative to ``customers`` even on a rerun.
    """
    columns = SCHEMAS["dim_customers"].names
    target = store.seed("dim_customers", customers).select(*columns)
    lines = _parse_keyed_lines(export, "dim_customers", "customer_key")

    existing_keys = customers.select(
        "customer_key", lit("updated").alias("merge_action")
    ).distinct()
    latest = latest_per_key(
        filter_valid_lines(lines).select("line_id", *columns),
        ["customer_key"],
        "line_id",
    )
    incoming = (
        latest.drop("line_id")
        .join(existing_keys, "customer_key", "left")
        .fillna({"merge_action": "inserted"})
    )
    merged = upsert_by_key(
        target.withColumn("merge_action", lit("kept")), incoming, ["customer_key"]
    )
    written = store.write_all(
        {"rejected_customer_lines": bad_lines(lines), "dim_customers": merged}
    )
    return written["dim_customers"]


def merge_orders(fact: DataFrame, export: DataFrame, store: TableStore) -> DataFrame:
    """Upsert the exported orders, replacing all stored lines of each, and return the updated monthly totals.

    ``fact`` seeds the stored table. The stored ``is_merged`` column flags the lines that came from
    the latest export.
    """
    columns = SCHEMAS["fact_sales"].names
    target = store.seed("fact_sales", fact).select(
        *columns, lit(False).alias("is_merged")
    )
    lines = _parse_keyed_lines(export, "fact_sales", "order_number")

    incoming = filter_valid_lines(lines).select(*columns, lit(True).alias("is_merged"))
    merged = upsert_by_key(target, incoming, ["order_number"])
    written = store.write_all(
        {"rejected_order_lines": bad_lines(lines), "fact_sales": merged}
    )
    return store.write("monthly_totals", _compute_monthly_totals(written["fact_sales"]))


def _parse_keyed_lines(export: DataFrame, table: str, key: str) -> DataFrame:
    """Parse and materialize the export lines for ``table``, marking those with a null merge key as invalid."""
    is_missing_key = isnull("reason") & isnull(key)
    rejection_values = {"reason": lit("missing_key"), "column_name": lit(key)}
    return materialize(
        update_where(parse_export(export, table), rejection_values, is_missing_key)
    )


def _compute_monthly_totals(fact: DataFrame) -> DataFrame:
    monthly_totals = fact.groupBy(
        trunc("order_date", "month").alias("order_month")
    ).agg(
        count("*").alias("line_count"),
        count_if("is_merged").alias("merged_lines"),
        F.sum("sales_amount").alias("total_sales"),
    )
    return monthly_totals.withColumn("order_month", month_key("order_month"))
