"""Daily unit sales forecasts per store.

Each store has a baseline level for each day of the week and a single growth rate shared by all days.
Both are fitted with closed-form weighted least squares, using weights that decay with age. After the
first aggregation, all steps operate on one row per store and day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    dayofweek,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tallymill.plans.cafe.lines import clean_sales_lines
from tallymill.sources.scratch import materialize

# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 120

# History length at which the growth estimate is shrunk by 50%. Longer histories get less shrinkage.
MIN_TREND_HISTORY_DAYS = 42

# Longer gaps between sales are treated as temporary store closures rather than zero demand.
MAX_GAP_DAYS = 14


def aggregate_daily_units(sales_df: DataFrame) -> DataFrame:
    """Sum units sold per store and day. Days without sales are omitted."""
    return (
        clean_sales_lines(sales_df.dropna(subset=["sold_at", "store_location"]))
        .groupBy("store_location", to_date("sold_at").alias("sale_date"))
        .agg(zeroifnull(F.sum("quantity")).alias("units"))
    )


def forecast_demand(sales_df: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return ``forecast_units`` and ``actual_units`` for ``days`` days from ``start``, training on earlier sales."""
    daily_df = materialize(aggregate_daily_units(sales_df))
    day = col("sale_date")
    next_sale = lead(day).over(Window.partitionBy("store_location").orderBy(day))
    gap_fill_end = when(datediff(next_sale, day) - 1 > MAX_GAP_DAYS, day).otherwise(
        date_sub(next_sale, 1)
    )
    date_spine_df = (
        daily_df.filter(day < start)
        .withColumn("through", coalesce(gap_fill_end, lit(start + timedelta(days - 1))))
        .select("store_location", explode(sequence(day, "through")).alias("sale_date"))
    )
    day_index = datediff("sale_date", lit(start))
    series_df = date_spine_df.join(
        daily_df, ["store_location", "sale_date"], "left"
    ).withColumns(
        {
            "units": zeroifnull("units"),
            "time": day_index,
            "weight": when(day_index < 0, F.pow(lit(2.0), day_index / HALF_LIFE_DAYS)),
        }
    )
    return (
        _fit(series_df)
        .filter(col("time") >= 0)
        .select(
            "store_location",
            "sale_date",
            col("units").alias("actual_units"),
            "forecast_units",
        )
    )


def _fit(series_df: DataFrame) -> DataFrame:
    """Fit the model and add ``forecast_units`` to every row. Rows with a null weight do not affect the fit."""
    by_store = Window.partitionBy("store_location")
    by_store_weekday = Window.partitionBy("store_location", dayofweek("sale_date"))
    units = col("units")
    day_index = col("time")
    level = col("level")
    offset = col("offset")

    def wavg(value: Column, window: Window) -> Column:
        return try_divide(
            F.sum(value * col("weight")).over(window), F.sum("weight").over(window)
        )

    baseline_df = series_df.withColumn(
        "store_level", wavg(units, by_store)
    ).withColumns(
        {
            "level": coalesce(wavg(units, by_store_weekday), "store_level", lit(0.0)),
            "offset": zeroifnull(day_index - wavg(day_index, by_store_weekday)),
        }
    )
    growth = try_divide(
        wavg(level * offset * (units - level), by_store),
        wavg((level * offset) ** 2, by_store),
    )
    history_weight = count("weight").over(by_store) ** 3
    shrunk_growth = (
        zeroifnull(growth)
        * history_weight
        / (history_weight + MIN_TREND_HISTORY_DAYS**3)
    )
    return baseline_df.withColumn(
        "forecast_units", greatest(level * (1 + shrunk_growth * offset), lit(0.0))
    )
