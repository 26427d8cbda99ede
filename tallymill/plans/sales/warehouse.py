"""End-to-end sales pipeline: from a CSV export to typed tables, six analyses and two report views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallymill.operators.merging import union_all
from tallymill.plans.sales import customers, products, reports, trends
from tallymill.plans.sales.loading import load_export, read_export
from tallymill.sources.catalog import quote_identifier, publish_view
from tallymill.sources.scratch import literal_path
from tallymill.sources.store import TableStore

_SALES_COLUMNS = ("sales_amount", "total_sales", "current_sales")


def run_warehouse(
    export: DataFrame,
    store: TableStore,
    namespace: str,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the export, write the analyses and publish the views. Return each output's row count and sales total."""
    tables = load_export(export, store, namespace, strict)
    fact = tables["fact_sales"]
    analyses = store.write_all(
        {
            "sales_by_month": trends.aggregate_by_month(fact),
            "sales_running_total": trends.running_total(fact),
            "sales_product_yoy": trends.compute_product_yoy(
                fact, tables["dim_products"]
            ),
            "sales_category_share": products.compute_category_share(
                fact, tables["dim_products"]
            ),
            "sales_cost_bands": products.count_by_cost_band(tables["dim_products"]),
            "sales_customer_segments": customers.count_by_segment(
                fact, tables["dim_customers"]
            ),
        }
    )
    table_ids = {table: quote_identifier(f"{namespace}.{table}") for table in tables}
    view_queries = {
        "sales_customer_report": reports.customer_report_sql(
            table_ids["fact_sales"], table_ids["dim_customers"], as_of
        ),
        "sales_product_report": reports.product_report_sql(
            table_ids["fact_sales"], table_ids["dim_products"], as_of
        ),
    }
    views = {
        name: publish_view(store.spark, f"{namespace}.{name}", sql)
        for name, sql in view_queries.items()
    }
    return union_all(
        _compute_control_totals(name, df)
        for name, df in {**tables, **analyses, **views}.items()
    )


def reload_from_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    namespace: str = "sales_warehouse",
    strict: bool = False,
    run: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Call :func:`run_warehouse` on a directory of CSV files, mapped to tables by ``loading.read_export``."""
    raw_lines = spark.read.text(literal_path(csv_dir), recursiveFileLookup=True)
    store = TableStore(spark, output_dir, run, [raw_lines, strict, line_end])
    return run_warehouse(
        read_export(spark, csv_dir, line_end), store, namespace, as_of, strict
    )


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    sales = next(
        (F.sum(column) for column in _SALES_COLUMNS if column in df.columns), lit(None)
    )
    return df.agg(
        lit(name).alias("output_name"),
        count("*").alias("row_count"),
        sales.cast("long").alias("sales_total"),
    )
