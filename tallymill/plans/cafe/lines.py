"""Deduplication and shared measures for point-of-sale (POS) line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct


def clean_sales_lines(sales_df: DataFrame) -> DataFrame:
    """Deduplicate line items and add ``amount``. Lines resent by the POS can differ only in ``received_at``."""
    return (
        sales_df.drop("received_at")
        .distinct()
        .withColumn("amount", col("quantity") * col("unit_price"))
    )


def additive_measures() -> list[Column]:
    """Return the additive aggregates: ``orders`` (line item count), ``units`` and ``total_sales``."""
    return [
        count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("amount").cast("decimal(20,2)").alias("total_sales"),
    ]


def footfall() -> Column:
    """Return the ``footfall`` aggregate. POS data has no customer IDs, so it counts distinct transactions."""
    return count_distinct("transaction_id").alias("footfall")
