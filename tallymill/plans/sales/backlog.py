"""Daily shipping backlog.

Order lines are not exploded into one row per open day. Each emits a positive delta on the day it opens and a
negative delta on the day it ships, and the backlog is the running sum of those deltas over a daily date spine.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallymill.functions.dates import as_of_date
from tallymill.operators.merging import union_all

BACKLOG_METRICS = (
    "open_orders",
    "open_lines",
    "open_sales",
    "overdue_lines",
    "overdue_sales",
)


def shipping_backlog(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute ``BACKLOG_METRICS`` for every ``backlog_date`` from the first order date through ``as_of``.

    A line is open from its order date through the day before it ships, or indefinitely if its shipping date is null.
    It is overdue while it is open after its due date. An order is open while any of its lines is open.
    """
    order_date = col("order_date")
    sales = zeroifnull("sales_amount").cast("long")
    overdue_start = when(
        isnotnull("due_date"), greatest(order_date, date_add("due_date", 1))
    )
    lines = fact.filter(isnotnull(order_date))
    date_spine = (
        lines.agg(F.min(order_date).alias("first"))
        .filter(col("first") <= as_of_date(as_of))
        .select(explode(sequence("first", as_of_date(as_of))).alias("backlog_date"))
    )
    deltas = [
        _backlog_deltas(lines, order_date, open_lines=lit(1), open_sales=sales),
        _backlog_deltas(
            lines, overdue_start, overdue_lines=lit(1), overdue_sales=sales
        ),
        _open_order_deltas(lines.filter(isnotnull("order_number"))),
    ]
    daily_deltas = (
        union_all([date_spine, *deltas], pad=True)
        .filter(col("backlog_date") <= as_of_date(as_of))
        .groupBy("backlog_date")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in BACKLOG_METRICS))
    )
    return daily_deltas.withColumns(
        {
            name: F.sum(name).over(Window.orderBy("backlog_date"))
            for name in BACKLOG_METRICS
        }
    )


def _backlog_deltas(
    lines: DataFrame, start_date: Column, **amounts: Column
) -> DataFrame:
    """Emit ``amounts`` on ``start_date`` and reverse them on the shipping date, skipping lines already shipped."""
    shipping_date = col("shipping_date")
    deltas = (
        struct(
            day.alias("backlog_date"),
            *((sign * amount).alias(name) for name, amount in amounts.items())
        )
        for day, sign in ((start_date, 1), (shipping_date, -1))
    )
    open_lines = lines.filter(
        isnotnull(start_date) & (isnull(shipping_date) | (start_date < shipping_date))
    )
    return open_lines.select("order_number", inline(array(*deltas))).filter(
        isnotnull("backlog_date")
    )


def _open_order_deltas(lines: DataFrame) -> DataFrame:
    """Emit +1 on days when an order's open line count rises from zero, and -1 on days when it returns to zero."""
    deltas = _backlog_deltas(lines, col("order_date"), change=lit(1))
    daily_deltas = deltas.groupBy("order_number", "backlog_date").agg(
        F.sum("change").alias("change")
    )
    open_line_count = F.sum("change").over(
        Window.partitionBy("order_number").orderBy("backlog_date")
    )
    order_delta = (open_line_count > 0).cast("int") - (
        open_line_count > col("change")
    ).cast("int")
    return daily_deltas.select("backlog_date", order_delta.alias("open_orders"))
