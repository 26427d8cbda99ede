"""Data quality checks and profiling of the raw inventory before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    upper,
)

from tallymill.functions.text import fold_case_and_accents
from tallymill.operators.constraints import split_by_rules
from tallymill.operators.merging import union_all
from tallymill.operators.profiling import value_counts
from tallymill.operators.ranking import sort_evenly
from tallymill.plans.inventory.cleaning import (
    clean,
    build_validation_rules,
    has_zero_price,
)


def audit(raw: DataFrame) -> DataFrame:
    """Return one row per raw row and ``issue``: a null quantity, a zero price or a constraint violation."""
    rules = {
        "null_quantity": isnull("quantity"),
        "zero_price": has_zero_price(),
        **build_validation_rules(),
    }
    _, flagged_df = split_by_rules(raw, rules)
    return flagged_df.select(
        "source_row", explode("broken_rules").alias("issue"), "name"
    )


def category_and_stock_counts(raw: DataFrame) -> DataFrame:
    """Count listings per category and per case-insensitive ``out_of_stock`` value."""
    return value_counts(
        raw.withColumn("out_of_stock", upper("out_of_stock")),
        ["category", "out_of_stock"],
    )


def repeated_names(raw: DataFrame) -> DataFrame:
    """Return duplicate names, most frequent first. These are usually pack size variants, so cleaning keeps them."""
    counts_df = (
        raw.filter(isnotnull("name"))
        .groupBy("name")
        .agg(count("*").alias("number_of_repetitions"))
    )
    return sort_evenly(
        counts_df.filter(col("number_of_repetitions") > 1),
        desc("number_of_repetitions"),
    )


def summarize_spelling_variants(raw: DataFrame, normalize: bool = True) -> DataFrame:
    """Summarize each category and duplicate name as a ``field`` and ``value`` (its first spelling in sort order).

    ``spellings`` and ``listings`` are counted over raw rows; ``estimated_revenue`` and ``stock_weight`` are summed
    over cleaned rows. With ``normalize``, grouping ignores case and accents; otherwise it uses the exact spelling.
    """
    grams = col("weight_in_gms").cast("long") * col("available_quantity")
    clean_df = clean(raw).select(
        "category",
        "name",
        col("discounted_selling_price").alias("price"),
        grams.alias("grams"),
    )
    measures = ["listings", "price", "grams"]
    spelling_totals_df = (
        union_all(
            [raw.select("category", "name", lit(1).alias("listings")), clean_df],
            pad=True,
        )
        .unpivot(measures, ["category", "name"], "field", "spelling")
        .groupBy("field", "spelling")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    group_key = fold_case_and_accents("spelling") if normalize else col("spelling")
    agg_df = spelling_totals_df.groupBy("field", group_key.alias("key")).agg(
        F.min("spelling").alias("value"),
        count("spelling").alias("spellings"),
        F.sum("listings").alias("listings"),
        F.sum("price").cast("decimal(20,2)").alias("estimated_revenue"),
        F.sum("grams").alias("stock_weight"),
    )
    return agg_df.filter(
        (col("field") == "category") | (isnotnull("key") & (col("listings") > 1))
    ).drop("key")
