"""Streaming sales aggregations over order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from tallymill.functions.dates import month_key
from tallymill.operators.star import join_totals_to_dimension
from tallymill.plans.sales.customers import aggregate_customer_history
from tallymill.plans.sales.rules import customer_segment_sql
from tallymill.plans.sales.trends import filter_dated_lines
from tallymill.sources.store import TableStore
from tallymill.streaming.job import StreamingJob
from tallymill.streaming.sinks import AppendTable, UpsertTable


class SalesByCategory(StreamingJob):
    """Aggregate line counts, sales and units per month and product category.

    Each batch is pre-aggregated by product before the dimension join to avoid skew from bestsellers, then
    added to the running totals stored by the previous batch. That small table is the job's only state.
    """

    name = "sales_by_category"
    SCHEMA = "order_month string, category string, line_count bigint, total_sales bigint, total_quantity bigint"
    MEASURES = ("line_count", "total_sales", "total_quantity")

    def __init__(self, store: TableStore, products: DataFrame):
        super().__init__(store)
        self.products = products
        self.totals = AppendTable(store, f"{self.name}/totals", self.SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        per_product = (
            filter_dated_lines(batch_df)
            .groupBy("product_key", trunc("order_date", "month").alias("month"))
            .agg(
                count("*").alias("line_count"),
                F.sum("sales_amount").alias("total_sales"),
                F.sum("quantity").alias("total_quantity"),
            )
        )
        batch_totals = join_totals_to_dimension(
            per_product, self.products, "product_key", ["category"], self.MEASURES
        )
        running_totals = (
            batch_totals.select(
                month_key("month").alias("order_month"), "category", *self.MEASURES
            )
            .unionByName(self.totals.read(batch_id - 1, batch_id - 1))
            .groupBy("order_month", "category")
            .agg(*(F.sum(measure).alias(measure) for measure in self.MEASURES))
        )
        self.totals.append(batch_id, running_totals)

    def result(self) -> DataFrame:
        latest_version = max(self.totals.versions(), default=-1)
        return self.totals.read(latest_version, latest_version)

    def superseded(self) -> list[str]:
        return self.totals.folders()[:-2]


class CustomerProfiles(StreamingJob):
    """Maintain each customer's totals, lifespan and segment.

    Spark's state store holds four aggregates per customer, and each batch emits only the updated customers.
    """

    name = "customer_profiles"
    SCHEMA = (
        "customer_key bigint, line_count bigint, total_sales bigint, first_order_date date, "
        "last_order_date date, lifespan int, customer_segment string"
    )

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.profiles = UpsertTable(
            store, f"{self.name}/profiles", self.SCHEMA, ["customer_key"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        segment = expr(customer_segment_sql("lifespan", "total_sales"))
        return aggregate_customer_history(stream).withColumn(
            "customer_segment", segment
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.profiles.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.profiles.read()

    def superseded(self) -> list[str]:
        return self.profiles.superseded()
