"""Retail dashboard that computes all panels together, filtered by a shared category slicer."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallymill.operators.panels import (
    explode_panels,
    build_slicer_filter,
    with_selection_shares,
)
from tallymill.operators.skew import aggregate_with_single_shuffle
from tallymill.plans.retail.panels import panel_labels, total_profit, total_sales

# Named selections for the category slicer. None applies no filter.
DEFAULT_SELECTIONS = {"all": None, "furniture_technology": ("Furniture", "Technology")}


def build_dashboard(
    orders_df: DataFrame,
    selections: Mapping[str, Collection[str] | None] = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Return sales, profit, exact distinct customers and sales share per ``selection``, ``panel`` and ``label``.

    Cleaned order lines are pre-aggregated by customer, so a plain count gives each group's distinct customers.
    """
    conditions = {
        name: build_slicer_filter([(col("category"), categories)])
        for name, categories in selections.items()
    }
    group_cols = ["selection", "panel", "label"]

    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        exploded_df = explode_panels(df, conditions, panel_labels())
        return exploded_df.groupBy("customer", *group_cols).agg(
            total_sales(), total_profit()
        )

    metrics_df = (
        aggregate_with_single_shuffle(orders_df, "customer", aggregate_by_customer)
        .groupBy(*group_cols)
        .agg(
            total_sales("total_sales"),
            total_profit("total_profit"),
            count("customer").alias("customers"),
        )
    )
    # Compute share denominators from a two-column scan to avoid materializing per-product metrics before the write.
    sales_df = explode_panels(
        orders_df.select("category", col("sales").alias("total_sales")),
        conditions,
        {"": lit(None)},
    )
    return with_selection_shares(metrics_df, sales_df, {"sales_share": "total_sales"})
