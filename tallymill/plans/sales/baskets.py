"""Market basket analysis of products bought in the same order.

Only products that meet the minimum support are paired, and each *bulk* order is hashed into baskets that tasks
process pairwise. A product is also excluded from pair generation in its largest bulk order, its *anchor*: a pair
shared by two orders is found in the smaller one, and its anchor orders are then counted by lookup. A single bulk
order containing the whole catalogue therefore generates no pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.operators.skew import skew_safe_join
from tallymill.session import get_shuffle_partitions
from tallymill.sources.scratch import materialize

# An order with more products than this is a bulk order.
BASKET_SIZE = 1000

_PAIR = ["product_key_a", "product_key_b"]


def find_frequent_pairs(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with counts, confidence and lift."""
    if min_orders < 2:
        raise ValueError("a pair must be in at least two orders")
    items = materialize(fact.select("order_number", "product_key").dropna().distinct())
    order_sizes = materialize(
        items.groupBy("order_number").agg(count("*").alias("size"))
    )
    frequent_products = (
        items.groupBy("product_key")
        .agg(count("*").alias("orders"))
        .filter(col("orders") >= min_orders)
    )
    frequent_products = materialize(frequent_products)
    frequent_items = skew_safe_join(
        items, frequent_products, ["product_key"], "left_semi"
    )
    candidates = skew_safe_join(
        frequent_items,
        order_sizes.filter(col("size") > 1),
        ["order_number"],
        probe=items,
    )

    total_orders, max_size = order_sizes.agg(count("*"), F.max("size")).first()
    pairs = (
        _count_pairs_by_anchor(materialize(candidates))
        if (max_size or 0) > BASKET_SIZE
        else _count_pairs(candidates)
    )
    pair_stats = pairs = materialize(pairs.filter(col("orders_together") >= min_orders))
    for key, count_column in zip(_PAIR, ("orders_a", "orders_b")):
        pair_stats = skew_safe_join(
            pair_stats, frequent_products.toDF(key, count_column), [key], probe=pairs
        )

    pair_count, orders_a, orders_b = map(
        col, ("orders_together", "orders_a", "orders_b")
    )
    return pair_stats.select(
        *_PAIR,
        pair_count,
        orders_a,
        orders_b,
        (pair_count / orders_a).alias("confidence_a_to_b"),
        (pair_count / orders_b).alias("confidence_b_to_a"),
        (pair_count * float(total_orders) / (orders_a.cast("double") * orders_b)).alias(
            "lift"
        ),
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    basket_id = pmod(xxhash64("product_key"), ceil(col("size") / BASKET_SIZE)).alias(
        "basket"
    )
    baskets = items.groupBy("order_number", basket_id).agg(
        collect_list("product_key").alias("products")
    )
    return (
        baskets.join(
            baskets.toDF("order_number", "other_basket", "other_products"),
            "order_number",
        )
        .repartition(
            get_shuffle_partitions(items.sparkSession),
            "order_number",
            "basket",
            "other_basket",
        )
        .select(explode("products").alias("product_key_a"), "other_products")
        .select("product_key_a", explode("other_products").alias("product_key_b"))
        .filter(col("product_key_a") < col("product_key_b"))
        .groupBy(*_PAIR)
        .agg(count("*").alias("orders_together"))
    )


def _count_pairs_by_anchor(items: DataFrame) -> DataFrame:
    bulk_items = items.filter(col("size") > BASKET_SIZE)
    anchor_order = F.max(struct("size", "order_number"))["order_number"].alias(
        "order_number"
    )
    anchors = materialize(bulk_items.groupBy("product_key").agg(anchor_order))
    pairs = non_anchor_pairs = materialize(
        _count_pairs(items.join(anchors, anchors.columns, "left_anti"))
    )

    for side, other_side in ("a", "b"), ("b", "a"):
        key = f"product_key_{side}"
        lookup_keys = [f"home_{side}", f"product_key_{other_side}"]
        pairs = skew_safe_join(
            pairs,
            anchors.toDF(key, f"home_{side}"),
            [key],
            "left",
            probe=non_anchor_pairs,
        )
        bulk_lookup = bulk_items.select("order_number", "product_key", lit(1)).toDF(
            *lookup_keys, f"at_{side}"
        )
        pairs = pairs.join(bulk_lookup, lookup_keys, "left")
    anchor_b_count = when(~col("home_a").eqNullSafe(col("home_b")), col("at_b"))
    pair_count = (
        col("orders_together") + zeroifnull("at_a") + zeroifnull(anchor_b_count)
    )
    return pairs.select(*_PAIR, pair_count.alias("orders_together"))
