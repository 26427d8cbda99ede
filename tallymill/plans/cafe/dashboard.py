"""Coffee shop dashboard: computes all panels together using shared slicer filters."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, when

from tallymill.functions.dates import (
    WEEKDAYS,
    WEEKEND,
    hour_key,
    month_key,
    weekday_name,
)
from tallymill.functions.numbers import ratio
from tallymill.operators.panels import (
    explode_panels,
    build_slicer_filter,
    with_selection_shares,
)
from tallymill.operators.skew import aggregate_with_single_shuffle
from tallymill.plans.cafe.lines import additive_measures, clean_sales_lines
from tallymill.sources.scratch import materialize


@dataclass(frozen=True)
class Selection:
    """Selected slicer values: months (1-12) and weekday names. An unset slicer applies no filter."""

    months: Collection[int] | None = None
    weekdays: Collection[str] | None = None

    def __post_init__(self) -> None:
        invalid_values = (set(self.months or ()) - set(range(1, 13))) | (
            set(self.weekdays or ()) - set(WEEKDAYS)
        )
        if invalid_values:
            raise ValueError(
                f"not a month or a weekday: {sorted(map(str, invalid_values))}"
            )

    def holds(self) -> Column:
        """Return a predicate that matches the line items in this selection."""
        return build_slicer_filter(
            [(month("sold_at"), self.months), (weekday_name("sold_at"), self.weekdays)]
        )


STANDARD_SELECTIONS = {
    "all": Selection(),
    "spring_weekends": Selection(months=(3, 4, 5), weekdays=WEEKEND),
}


def _panel_labels() -> dict[str, Column]:
    is_weekend = weekday_name("sold_at").isin(*WEEKEND)
    return {
        "total": lit(None),
        "category": col("product_category"),
        "size": col("size"),
        "product": col("product"),
        "store": col("store_location"),
        "hour": hour_key("sold_at"),
        "weekday": weekday_name("sold_at"),
        "day_type": when(is_weekend, "weekend").when(~is_weekend, "weekday"),
        "month": month_key("sold_at"),
    }


def build_dashboard(
    sales_df: DataFrame, selections: Mapping[str, Selection] = STANDARD_SELECTIONS
) -> DataFrame:
    """Compute all metrics for each ``selection``, ``panel`` and ``label``.

    Footfall is not additive across labels, so it is counted separately for each one. Both that count and
    deduplication run per transaction, so the whole dashboard shuffles the raw sales only once.
    """
    labels = _panel_labels()
    conditions = {name: selection.holds() for name, selection in selections.items()}
    group_cols = ["selection", "panel", "label"]

    def aggregate_by_transaction(df: DataFrame) -> DataFrame:
        exploded_df = explode_panels(clean_sales_lines(df), conditions, labels)
        return exploded_df.groupBy("transaction_id", *group_cols).agg(
            *additive_measures()
        )

    metrics_df = materialize(
        aggregate_with_single_shuffle(
            sales_df, "transaction_id", aggregate_by_transaction
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("orders").alias("orders"),
            count("*").alias("footfall"),
            F.sum("units").alias("units"),
            F.sum("total_sales").cast("decimal(20,2)").alias("total_sales"),
        )
        .withColumns(
            {
                "avg_bill": ratio("total_sales", "footfall"),
                "avg_units": ratio("units", "footfall"),
            }
        )
    )
    share_cols = {"sales_share": "total_sales", "order_share": "orders"}
    return with_selection_shares(
        metrics_df, metrics_df.filter(col("panel") == "total"), share_cols
    )
