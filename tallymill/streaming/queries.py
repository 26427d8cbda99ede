"""Entry points that run the streaming jobs on the tables in a data directory.

Each processes the files that have arrived since its last run with the same ``output_dir``, at most
``files_per_batch`` at a time, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.store import TableStore
from tallymill.sources.tables import read_table, stream_table
from tallymill.streaming.cafe import CafeHourly
from tallymill.streaming.layoffs import CleanLayoffs
from tallymill.streaming.sales import CustomerProfiles, SalesByCategory

# Process a large backlog in batches of this size, so an interruption loses at most one batch of work.
FILES_PER_BATCH = 1000


def sales_by_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update monthly sales per product category."""
    job = SalesByCategory(
        TableStore(spark, output_dir), read_table(spark, data_dir, "dim_products")
    )
    return job.catch_up(stream_table(spark, data_dir, "fact_sales", files_per_batch))


def customer_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each customer's totals, lifespan and segment."""
    job = CustomerProfiles(TableStore(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "fact_sales", files_per_batch))


def layoffs_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the cleaned layoffs table."""
    job = CleanLayoffs(TableStore(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "layoffs", files_per_batch))


def cafe_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update hourly sales and footfall per store."""
    job = CafeHourly(TableStore(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "cafe_sales", files_per_batch))
