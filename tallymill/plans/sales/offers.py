"""Product recommendations for each customer.

Customers are clustered into preference groups by label propagation over the customer-product graph.
Each is recommended their group's top products, falling back to overall bestsellers if there are too few.
No product-product or customer-customer pairs are generated, so the cost is linear in the
number of purchases, even for a guest account that has bought everything.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    inline,
    isnull,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.operators.ranking import top_k_per_group, with_row_number
from tallymill.operators.skew import explode_range, skew_safe_join
from tallymill.sources.scratch import materialize

# A product bought by only one member is not evidence of a group preference.
MIN_GROUP_BUYERS = 2


def get_purchases_before(fact: DataFrame, cutoff: date) -> DataFrame:
    """Return the distinct customer-product pairs from order lines dated before ``cutoff``."""
    return (
        fact.filter(col("order_date") < cutoff)
        .select("customer_key", "product_key")
        .dropna()
        .distinct()
    )


def recommend_products(
    purchases: DataFrame,
    k: int = 5,
    num_iterations: int = 2,
    min_group_buyers: int = MIN_GROUP_BUYERS,
) -> DataFrame:
    """Return the top ``k`` products each customer has not yet bought, with a 1-based ``offer_rank``."""
    purchases = materialize(purchases)
    popularity = purchases.groupBy("product_key").agg(count("*").alias("buyers"))
    groups = _assign_preference_groups(purchases, popularity, num_iterations)
    rankings = _rank_products_by_group(purchases, popularity, groups, min_group_buyers)
    candidates = skew_safe_join(
        _get_candidate_ranks(groups, rankings, k),
        rankings.select("place", "product_key"),
        ["place"],
    )

    # A sentinel place of 0 marks already purchased products, which avoids a separate anti join.
    unpurchased = (
        candidates.unionByName(purchases.withColumn("place", lit(0)))
        .groupBy("customer_key", "product_key")
        .agg(F.min("place").alias("place"))
        .filter(col("place") > 0)
    )
    recommendations = top_k_per_group(
        unpurchased, ["customer_key"], ["place"], k, "offer_rank"
    )
    return recommendations.select("customer_key", "offer_rank", "product_key")


def _assign_preference_groups(
    purchases: DataFrame, popularity: DataFrame, num_iterations: int
) -> DataFrame:
    """Return each customer's group label (``taste``) and number of purchased products (``links``).

    Each customer's initial label is one of their products, sampled with inverse popularity weights so
    that no bestseller dominates every group. Products and customers then alternately adopt the label
    that is most common among their neighbors in the purchase graph.
    """
    uniform = (pmod(xxhash64("product_key"), lit(2**30)) + 0.5) / 2**30
    sampling_scores = popularity.select(
        "product_key", (-log(uniform) * col("buyers")).alias("draw")
    )
    customers = materialize(
        skew_safe_join(purchases, sampling_scores, ["product_key"])
        .groupBy("customer_key")
        .agg(min_by("product_key", "draw").alias("taste"), count("*").alias("links"))
    )
    for _ in range(num_iterations):
        products = _propagate_labels(
            purchases,
            customers.withColumn("weight", lit(1.0)),
            "customer_key",
            "product_key",
        )
        customers = _propagate_labels(
            purchases, products, "product_key", "customer_key"
        )
    return customers.select("customer_key", "taste", "links")


def _propagate_labels(
    purchases: DataFrame, source_labels: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    """Label each target node by a weighted vote of its neighbors. The winning vote share becomes its weight."""
    labeled_edges = skew_safe_join(
        purchases, source_labels.select(source_key, "taste", "weight"), [source_key]
    )
    # Decimal sums are independent of row order, which keeps tie-breaking deterministic across runs.
    label_weights = labeled_edges.groupBy(target_key, "taste").agg(
        F.sum(col("weight").cast("decimal(7,6)")).alias("votes"),
        count("*").alias("links"),
    )
    return materialize(
        label_weights.groupBy(target_key).agg(
            max_by("taste", struct("votes", xxhash64("taste"))).alias("taste"),
            try_divide(F.max("votes"), F.sum("votes")).alias("weight"),
            F.sum("links").alias("links"),
        )
    )


def _rank_products_by_group(
    purchases: DataFrame,
    popularity: DataFrame,
    groups: DataFrame,
    min_group_buyers: int,
) -> DataFrame:
    """Rank products by buyer count per group, then overall (null ``taste``). ``place`` is a global row number."""
    group_popularity = (
        skew_safe_join(
            purchases, groups.select("customer_key", "taste"), ["customer_key"]
        )
        .groupBy("taste", "product_key")
        .agg(count("*").alias("buyers"))
        .filter(col("buyers") >= min_group_buyers)
    )
    buyer_counts = group_popularity.unionByName(popularity, allowMissingColumns=True)
    return with_row_number(
        buyer_counts, [asc_nulls_last("taste"), desc("buyers"), "product_key"], "place"
    )


def _get_candidate_ranks(groups: DataFrame, rankings: DataFrame, k: int) -> DataFrame:
    """Return the candidate ranks guaranteed to contain each customer's top ``k`` recommendations.

    Reading ``links + k`` ranks is enough even if all of a customer's purchases rank first. The overall
    ranking is used only when the group's ranking is shorter than that.
    """
    rank_ranges = rankings.groupBy("taste").agg(
        F.min("place").alias("top"), count("*").alias("length")
    )
    overall_range = (
        rank_ranges.filter(isnull("taste")).select(struct("top", "length")).scalar()
    )
    search_depth = col("links") + k
    search_ranges = array(
        struct("top", "length"),
        when(zeroifnull("length") < search_depth, overall_range),
    )
    customer_ranges = skew_safe_join(groups, rank_ranges, ["taste"], "left").select(
        "customer_key", "links", search_ranges.alias("spans")
    )
    exploded_ranges = customer_ranges.select("customer_key", "links", inline("spans"))
    last_rank = col("top") + least(search_depth, "length") - 1
    return explode_range(exploded_ranges, col("top"), last_rank, "place").select(
        "customer_key", "place"
    )
