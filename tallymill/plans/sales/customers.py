"""Customer segmentation, VIP attainment and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    min_by,
    trunc,
    when,
    zeroifnull,
)

from tallymill.functions.dates import age, completed_months, month_key
from tallymill.functions.numbers import ratio
from tallymill.operators.star import join_totals_to_dimension
from tallymill.plans.sales.rules import (
    MIN_TENURE_MONTHS,
    VIP_SPEND_THRESHOLD,
    age_group_sql,
    customer_segment_sql,
)
from tallymill.plans.sales.trends import filter_dated_lines


def aggregate_customer_history(fact: DataFrame) -> DataFrame:
    """Aggregate line count, sales, first and last order dates, and lifespan in months per customer.

    Also supports streaming DataFrames.
    """
    return (
        fact.filter(isnotnull("customer_key"))
        .groupBy("customer_key")
        .agg(
            count("*").alias("line_count"),
            F.sum("sales_amount").alias("total_sales"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn("lifespan", completed_months("first_order_date", "last_order_date"))
    )


def count_by_segment(
    fact: DataFrame,
    customers: DataFrame,
    corrected: bool = False,
    min_tenure_months: int = MIN_TENURE_MONTHS,
    spend_threshold: int = VIP_SPEND_THRESHOLD,
) -> DataFrame:
    """Count VIP, Regular and New customers. Lines with a null order date count towards spend."""
    matched_history = join_totals_to_dimension(
        aggregate_customer_history(fact), customers, "customer_key", [], ["total_sales"]
    )
    segment = expr(
        customer_segment_sql(
            "lifespan", "total_sales", corrected, min_tenure_months, spend_threshold
        )
    )
    return (
        matched_history.groupBy(segment.alias("customer_segment"))
        .agg(count("*").alias("total_customers"))
        .orderBy(desc("total_customers"))
    )


def segment_by_age(
    fact: DataFrame, customers: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Aggregate customer count and sales by segment and age group, using the corrected rules.

    Customers are deduplicated by key, keeping the earliest birthdate.
    """
    history = aggregate_customer_history(filter_dated_lines(fact)).fillna(
        {"total_sales": 0}
    )
    birthdates = customers.groupBy("customer_key").agg(
        F.min("birthdate").alias("birthdate")
    )
    return (
        history.join(
            birthdates.withColumn("age", age("birthdate", as_of)), "customer_key"
        )
        .groupBy(
            expr(customer_segment_sql("lifespan", "total_sales", corrected=True)).alias(
                "customer_segment"
            ),
            expr(age_group_sql("age", corrected=True)).alias("age_group"),
        )
        .agg(
            count("*").alias("total_customers"),
            F.sum("total_sales").alias("total_sales"),
        )
    )


def vip_attainment(
    fact: DataFrame,
    min_tenure_months: int = MIN_TENURE_MONTHS,
    spend_threshold: int = VIP_SPEND_THRESHOLD,
) -> DataFrame:
    """Return the first order date on which each customer met both the VIP tenure and cumulative spend criteria.

    Lines are pre-aggregated by day, so even a skewed customer's window partition has only one row per day.
    """
    daily_sales = (
        filter_dated_lines(fact)
        .filter(isnotnull("customer_key"))
        .groupBy("customer_key", "order_date")
        .agg(zeroifnull(F.sum("sales_amount")).alias("sales"))
    )
    cumulative_window = (
        Window.partitionBy("customer_key")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = daily_sales.withColumns(
        {
            "first_order_date": F.min("order_date").over(cumulative_window),
            "spend": F.sum("sales").over(cumulative_window),
        }
    )
    is_vip = (
        completed_months("first_order_date", "order_date") >= min_tenure_months
    ) & (col("spend") > spend_threshold)
    return (
        running_totals.withColumn("vip_day", when(is_vip, col("order_date")))
        .groupBy("customer_key", "first_order_date")
        .agg(
            F.min("vip_day").alias("vip_date"),
            min_by("spend", "vip_day").alias("spend_at_vip"),
            F.sum("sales").alias("total_sales"),
        )
        .filter(isnotnull("vip_date"))
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales per cohort, defined by month of first purchase."""
    monthly_activity = (
        filter_dated_lines(fact)
        .filter(isnotnull("customer_key"))
        .groupBy("customer_key", trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales_amount").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_key")))
    )
    cohort_metrics = monthly_activity.groupBy(
        "cohort", completed_months("cohort", "month").alias("month_offset")
    ).agg(count("*").alias("active_customers"), F.sum("sales").alias("total_sales"))
    # Every customer is active in their first month, so the maximum active count equals the cohort size.
    with_cohort_size = cohort_metrics.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
    )
    return with_cohort_size.select(
        month_key("cohort").alias("cohort_month"),
        "month_offset",
        "active_customers",
        "cohort_size",
        ratio("active_customers", "cohort_size").alias("retention"),
        "total_sales",
    )
