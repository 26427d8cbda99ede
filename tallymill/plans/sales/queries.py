"""Sales jobs that read ``fact_sales``, ``dim_customers``, ``dim_products`` and ``export_lines`` from a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import REPORT_DATE
from tallymill.plans.sales import (
    audit,
    backlog,
    baskets,
    clusters,
    customers,
    extract,
    loading,
    merging,
    offers,
    products,
    reports,
    summaries,
    trends,
    warehouse,
)
from tallymill.sources.catalog import parquet_relation, publish_view
from tallymill.sources.scratch import create_scratch_dir
from tallymill.sources.store import TableStore
from tallymill.sources.tables import (
    read_checked_table,
    read_table,
    read_tables,
    table_path,
)


def warehouse_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = REPORT_DATE,
    namespace: str = "sales_warehouse",
    strict: bool = False,
    run: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Build typed tables, six analyses and two views from the CSV export, and return control totals.

    With ``csv``, ``data_dir`` contains raw CSV files instead of the ``export_lines`` table.
    """
    if csv:
        return warehouse.reload_from_folder(
            spark, data_dir, output_dir, as_of, namespace, strict, run
        )
    export = read_checked_table(spark, data_dir, "export_lines")
    store = TableStore(spark, output_dir, run, [export, strict])
    return warehouse.run_warehouse(export, store, namespace, as_of, strict)


def csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = "sales_load",
    strict: bool = False,
) -> DataFrame:
    """Overwrite the three tables with the valid export lines, quarantine the rest and return ``fact_sales``."""
    export = read_table(spark, data_dir, "export_lines")
    return loading.load_export(
        export, TableStore(spark, output_dir), namespace, strict
    )["fact_sales"]


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export line that would fail a strict load, with its rejection reason."""
    _, rejected = loading.split_export(read_table(spark, data_dir, "export_lines"))
    return rejected.drop("line_text")


def full_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Test a restore: dump the star schema to CSV, reload it ``loads`` times and profile the loaded columns."""
    dump_dir = create_scratch_dir(spark)
    store = TableStore(spark, output_dir)
    loading.write_csv_files(
        {table: read_table(spark, data_dir, table) for table in loading.STAR_TABLES},
        dump_dir,
    )
    results = [loading.load_files(dump_dir, store, line_end="\n") for _ in range(loads)]
    return loading.profile_columns(results[-1])


def customer_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Upsert the export into the stored customer dimension and return the result."""
    dimension, export = read_tables(spark, data_dir, "dim_customers", "export_lines")
    return merging.upsert_customers(
        dimension, export, TableStore(spark, output_dir, run, [dimension, export])
    )


def order_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Merge the export's new and corrected orders into the stored fact table and return the monthly totals."""
    fact, export = read_tables(spark, data_dir, "fact_sales", "export_lines")
    return merging.merge_orders(
        fact, export, TableStore(spark, output_dir, run, [fact, export])
    )


def customer_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = REPORT_DATE,
    view: str = "sales_customer_report",
) -> DataFrame:
    """Publish and return a view of each customer's age group, segment, totals, recency and averages."""
    fact, dimension = _get_parquet_relations(data_dir, "fact_sales", "dim_customers")
    return publish_view(
        spark, view, reports.customer_report_sql(fact, dimension, as_of)
    )


def product_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = REPORT_DATE,
    view: str = "sales_product_report",
) -> DataFrame:
    """Publish and return a view of each product's segment, totals, customer count, recency and averages."""
    fact, dimension = _get_parquet_relations(data_dir, "fact_sales", "dim_products")
    return publish_view(spark, view, reports.product_report_sql(fact, dimension, as_of))


def corrected_customer_report(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Build the customer report with distinct counts, exact averages and corrected segmentation rules."""
    fact, dimension = read_tables(spark, data_dir, "fact_sales", "dim_customers")
    return reports.build_customer_report(fact, dimension, as_of, corrected=True)


def corrected_product_report(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Build the product report with distinct order counts and exact averages."""
    fact, dimension = read_tables(spark, data_dir, "fact_sales", "dim_products")
    return reports.build_product_report(fact, dimension, as_of, corrected=True)


def customer_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return each customer's totals, averages and distinct order and product counts."""
    return summaries.customer_summary(
        *read_tables(spark, data_dir, "fact_sales", "dim_customers"), as_of
    )


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's totals, averages and distinct order count."""
    return summaries.product_summary(
        *read_tables(spark, data_dir, "fact_sales", "dim_products")
    )


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, distinct customers and units by month of the year."""
    return trends.aggregate_by_month(read_table(spark, data_dir, "fact_sales"))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with running totals and the cumulative average price."""
    return trends.running_total(read_table(spark, data_dir, "fact_sales"))


def product_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly sales with its own average and its previous year."""
    return trends.compute_product_yoy(
        *read_tables(spark, data_dir, "fact_sales", "dim_products")
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of overall sales."""
    return products.compute_category_share(
        *read_tables(spark, data_dir, "fact_sales", "dim_products")
    )


def cost_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per cost band."""
    return products.count_by_cost_band(read_table(spark, data_dir, "dim_products"))


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales, with their cumulative revenue share."""
    return products.compute_pareto(read_table(spark, data_dir, "fact_sales"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count VIP, Regular and New customers."""
    return customers.count_by_segment(
        *read_tables(spark, data_dir, "fact_sales", "dim_customers")
    )


def corrected_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment, treating spend equal to the VIP threshold as Regular."""
    return customers.count_by_segment(
        *read_tables(spark, data_dir, "fact_sales", "dim_customers"), corrected=True
    )


def segment_by_age(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Aggregate customer counts and sales by segment and age group."""
    return customers.segment_by_age(
        *read_tables(spark, data_dir, "fact_sales", "dim_customers"), as_of
    )


def vip_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date on which each customer first qualified as a VIP."""
    return customers.vip_attainment(read_table(spark, data_dir, "fact_sales"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly cohort who return in each later month."""
    return customers.cohort_retention(read_table(spark, data_dir, "fact_sales"))


def star_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the reports would silently drop or duplicate."""
    return audit.audit_star_schema(
        *read_tables(spark, data_dir, "fact_sales", "dim_customers", "dim_products")
    )


def bi_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a sales cube by year, category and country, including all subtotals."""
    cube = extract.build_sales_cube(
        *read_tables(spark, data_dir, "fact_sales", "dim_customers", "dim_products")
    )
    return TableStore(spark, output_dir).write("sales_bi_extract", cube)


def customers_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and estimate distinct customers and orders per period from the sketches alone."""
    sketches = extract.build_monthly_sketches(read_table(spark, data_dir, "fact_sales"))
    return extract.estimate_period_counts(
        TableStore(spark, output_dir).write("sales_monthly_sketches", sketches)
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE, k: int = 4
) -> DataFrame:
    """Cluster customers by recency, order frequency and spend (RFM)."""
    return clusters.cluster_customers(
        read_table(spark, data_dir, "fact_sales"), as_of, k
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 1, 1),
    k: int = 5,
    min_group_buyers: int = offers.MIN_GROUP_BUYERS,
) -> DataFrame:
    """Recommend additional products to each customer based on purchases before ``cutoff``."""
    purchases = offers.get_purchases_before(
        read_table(spark, data_dir, "fact_sales"), cutoff
    )
    return offers.recommend_products(purchases, k, min_group_buyers=min_group_buyers)


def bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Find product pairs frequently ordered together, with their association strength in each direction."""
    return baskets.find_frequent_pairs(
        read_table(spark, data_dir, "fact_sales"), min_orders
    )


def shipping_backlog(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Compute the daily backlog of unshipped and overdue orders, lines and sales."""
    return backlog.shipping_backlog(read_table(spark, data_dir, "fact_sales"), as_of)


def _get_parquet_relations(data_dir: str, *tables: str) -> list[str]:
    return [parquet_relation(table_path(data_dir, table)) for table in tables]
