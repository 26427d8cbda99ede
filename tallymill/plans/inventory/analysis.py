"""Analytical queries over the cleaned inventory listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    upper,
)

from tallymill.functions.numbers import band, rounded_ratio
from tallymill.operators.ranking import sort_evenly, top_k

# Inclusive upper bound of each weight band, in grams.
WEIGHT_BANDS = {"Low": 1000, "Medium": 5000, "Bulk": None}

_OFFER_COLUMNS = ["name", "mrp", "discount_percent"]


def top_discounts(listings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` distinct offers by discount percentage."""
    order_by = [desc_nulls_last("discount_percent"), "name", asc_nulls_last("mrp")]
    return top_k(listings.select(*_OFFER_COLUMNS).distinct(), order_by, k)


def out_of_stock(listings: DataFrame, min_mrp: int | None = None) -> DataFrame:
    """Return distinct out-of-stock products by descending list price, with an optional minimum list price."""
    products_df = listings.select(
        "name", "mrp", upper("out_of_stock").alias("out_of_stock")
    )
    products_df = products_df.filter(col("out_of_stock") == "TRUE")
    if min_mrp is not None:
        products_df = products_df.filter(col("mrp") >= min_mrp)
    return sort_evenly(products_df.distinct(), desc_nulls_last("mrp"))


def premium_low_discount(
    listings: DataFrame, mrp_above: int = 500, discount_below: int = 10
) -> DataFrame:
    """Return distinct offers with a high list price and a low discount, sorted by descending list price."""
    premium_df = listings.filter(
        (col("mrp") > mrp_above) & (col("discount_percent") < discount_below)
    )
    return sort_evenly(
        premium_df.select(*_OFFER_COLUMNS).distinct(),
        desc("mrp"),
        desc("discount_percent"),
    )


def top_discount_categories(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories by average discount, ranked after rounding to two decimal places."""
    avg_discount = rounded_ratio(
        F.sum("discount_percent"), count("discount_percent")
    ).cast("decimal(5,2)")
    averages_df = listings.groupBy("category").agg(
        avg_discount.alias("average_discount_percentage")
    )
    return top_k(
        averages_df,
        [desc_nulls_last("average_discount_percentage"), asc_nulls_last("category")],
        k,
    )


def price_per_gram(listings: DataFrame, min_grams: int = 100) -> DataFrame:
    """Return the price per gram of distinct products weighing at least ``min_grams``, cheapest first."""
    unit_price = rounded_ratio("discounted_selling_price", "weight_in_gms").cast(
        "decimal(8,2)"
    )
    return (
        listings.filter(col("weight_in_gms") >= min_grams)
        .select("name", "discounted_selling_price", "weight_in_gms")
        .distinct()
        .withColumn("price_per_gram", unit_price)
        .transform(sort_evenly, asc_nulls_first("price_per_gram"))
    )


def weight_bands(listings: DataFrame) -> DataFrame:
    """Classify each listing by weight as ``Low``, ``Medium`` or ``Bulk``. Null weights default to ``Bulk``."""
    return listings.select(
        "name",
        "weight_in_gms",
        band("weight_in_gms", WEIGHT_BANDS).alias("weight_category"),
    )


def revenue(listings: DataFrame) -> DataFrame:
    """Return estimated revenue (one pack sold per listing) and total stock value per category."""
    price = col("discounted_selling_price")
    return (
        listings.groupBy("category")
        .agg(
            F.sum(price).cast("decimal(20,2)").alias("estimated_revenue"),
            F.sum(price * col("available_quantity"))
            .cast("decimal(28,2)")
            .alias("stock_value"),
        )
        .orderBy(desc_nulls_last("estimated_revenue"))
    )


def stock_weight(listings: DataFrame) -> DataFrame:
    """Return total stock weight in grams per category, heaviest first."""
    stock_grams = col("weight_in_gms").cast("long") * col("available_quantity")
    return (
        listings.groupBy("category")
        .agg(F.sum(stock_grams).alias("weight_per_category"))
        .orderBy(desc_nulls_last("weight_per_category"))
    )
