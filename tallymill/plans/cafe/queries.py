"""Coffee shop jobs that read the ``cafe_sales`` table from a data directory.

Every panel accepts the ``months`` and ``weekdays`` slicers. An unset slicer applies no filter.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.cafe import panels
from tallymill.plans.cafe.dashboard import (
    STANDARD_SELECTIONS,
    Selection,
    build_dashboard,
)
from tallymill.plans.cafe.forecast import forecast_demand
from tallymill.plans.cafe.lines import clean_sales_lines
from tallymill.sources.store import TableStore
from tallymill.sources.tables import read_table

Months = Sequence[int] | None
Weekdays = Sequence[str] | None


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cafe_sales")


def _load_filtered_lines(
    spark: SparkSession, data_dir: str, months: Months, weekdays: Weekdays
) -> DataFrame:
    return clean_sales_lines(
        _read_sales(spark, data_dir).filter(Selection(months, weekdays).holds())
    )


def dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Months = None,
    weekdays: Weekdays = None,
) -> DataFrame:
    """Write all panels, both unfiltered and for the selected months and weekdays (spring weekends by default)."""
    selections = {"all": Selection(), "chosen": Selection(months, weekdays)}
    panels_df = build_dashboard(
        _read_sales(spark, data_dir),
        selections if months or weekdays else STANDARD_SELECTIONS,
    )
    return TableStore(spark, output_dir).write("cafe_dashboard", panels_df)


def kpis(
    spark: SparkSession, data_dir: str, months: Months = None, weekdays: Weekdays = None
) -> DataFrame:
    """Return total sales, footfall, and average sales and units per transaction."""
    return panels.compute_kpis(_load_filtered_lines(spark, data_dir, months, weekdays))


def by_hour(
    spark: SparkSession, data_dir: str, months: Months = None, weekdays: Weekdays = None
) -> DataFrame:
    """Return units sold per hour of the day."""
    return panels.by_hour(_load_filtered_lines(spark, data_dir, months, weekdays))


def by_weekday(
    spark: SparkSession, data_dir: str, months: Months = None, weekdays: Weekdays = None
) -> DataFrame:
    """Return order counts per day of the week."""
    return panels.by_weekday(_load_filtered_lines(spark, data_dir, months, weekdays))


def by_month(
    spark: SparkSession, data_dir: str, months: Months = None, weekdays: Weekdays = None
) -> DataFrame:
    """Return order counts and sales per month."""
    return panels.by_month(_load_filtered_lines(spark, data_dir, months, weekdays))


def by_store(
    spark: SparkSession, data_dir: str, months: Months = None, weekdays: Weekdays = None
) -> DataFrame:
    """Return footfall and sales per store."""
    return panels.by_store(_load_filtered_lines(spark, data_dir, months, weekdays))


def category_share(
    spark: SparkSession, data_dir: str, months: Months = None, weekdays: Weekdays = None
) -> DataFrame:
    """Return each category's sales and share of total sales."""
    return panels.category_share(
        _load_filtered_lines(spark, data_dir, months, weekdays)
    )


def size_share(
    spark: SparkSession, data_dir: str, months: Months = None, weekdays: Weekdays = None
) -> DataFrame:
    """Return each portion size's order count and share of total orders."""
    return panels.size_share(_load_filtered_lines(spark, data_dir, months, weekdays))


def top_products(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    months: Months = None,
    weekdays: Weekdays = None,
) -> DataFrame:
    """Return the top ``k`` products by sales."""
    return panels.top_products(
        _load_filtered_lines(spark, data_dir, months, weekdays), k
    )


def slicer_rankings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    months: Months = None,
    weekdays: Weekdays = None,
) -> DataFrame:
    """Return KPIs and top products per month and weekday, where ``all`` rolls up the selected values."""
    return panels.slicer_rankings(
        _load_filtered_lines(spark, data_dir, months, weekdays), k
    )


def hour_weekday_pivot(
    spark: SparkSession, data_dir: str, months: Months = None, weekdays: Weekdays = None
) -> DataFrame:
    """Return units sold per store and hour, pivoted by weekday."""
    return panels.hour_weekday_pivot(
        _load_filtered_lines(spark, data_dir, months, weekdays)
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 6, 3), days: int = 28
) -> DataFrame:
    """Return forecast and actual daily units per store, beginning at ``start``."""
    return forecast_demand(_read_sales(spark, data_dir), start, days)
