"""Data quality checks for the star schema. It has no key constraints, so reports can silently drop or repeat rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallymill.operators.merging import union_all


def audit_star_schema(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count ``violations`` per ``check_name``: null, orphaned and duplicate keys, null order dates and duplicate rows.

    The fact table is scanned once. Fact and dimension keys are unioned and counted together to avoid a join.
    """
    dimensions = {"customer_key": customers, "product_key": products}
    line_counts = fact.groupBy(*fact.columns).agg(F.count("*").alias("lines"))
    fact_keys = line_counts.select(
        explode(array(*map(_key_struct, dimensions))).alias("key"),
        "lines",
        when(isnull("order_date"), col("lines")).alias("null_order_date"),
        (col("lines") - 1).alias("repeated_line"),
    )
    dimension_keys = [
        df.select(_key_struct(name), lit(1).alias("listings"))
        for name, df in dimensions.items()
    ]
    line_checks = ["null_order_date", "repeated_line"]
    key_counts = (
        union_all([fact_keys, *dimension_keys], pad=True)
        .groupBy("key.name", "key.value")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("lines", "listings", *line_checks)
            )
        )
    )

    # Each fact row appears once per dimension, so count row-level violations under one key to avoid double counting.
    checks = _key_checks("customer_key") | _key_checks("product_key")
    checks |= {
        name: when(col("name") == "customer_key", col(name)) for name in line_checks
    }
    violations = key_counts.agg(
        *(zeroifnull(F.sum(count)).alias(name) for name, count in checks.items())
    )
    return violations.unpivot([], list(checks), "check_name", "violations")


def _key_struct(name: str) -> Column:
    return struct(lit(name).alias("name"), col(name).alias("value")).alias("key")


def _key_checks(name: str) -> dict[str, Column]:
    is_target_key = col("name") == name
    fact_count = col("lines")
    dimension_count = col("listings")
    return {
        f"null_{name}": when(is_target_key & isnull("value"), fact_count),
        f"unknown_{name}": when(
            is_target_key & isnotnull("value") & (dimension_count == 0), fact_count
        ),
        f"repeated_{name}": when(
            is_target_key & (dimension_count > 1), dimension_count - 1
        ),
    }
