"""Graph and similarity analysis of the co-star network."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, monotonically_increasing_id

from tallymill.functions.lists import distinct_entries
from tallymill.operators.graph import connected_components, bipartite_shortest_distances
from tallymill.operators.similarity import find_similar_sets
from tallymill.operators.skew import skew_safe_join


def find_cast_components(titles: DataFrame) -> DataFrame:
    """Return each actor with their connected component's name (its minimum actor name) and size."""
    # Linking each actor to the first cast member yields the same components as linking all pairs.
    edges = titles.select(distinct_entries("casts").alias("cast")).select(
        explode("cast").alias("node"), get("cast", 0).alias("neighbour")
    )
    labels = connected_components(edges)
    components = labels.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    return skew_safe_join(labels, components, ["component"]).select(
        col("node").alias("actor"), "group_name", "group_size"
    )


def compute_actor_distances(titles: DataFrame, actor: str) -> DataFrame:
    """Compute each actor's shortest distance from ``actor`` in co-star hops, or null if unreachable."""
    credits = titles.select(
        monotonically_increasing_id().alias("team"), "casts"
    ).select("team", explode(distinct_entries("casts")).alias("member"))
    return bipartite_shortest_distances(credits, actor).withColumnRenamed(
        "member", "actor"
    )


def find_similar_casts(
    titles: DataFrame, min_similarity: Fraction = Fraction(1, 2), min_shared: int = 3
) -> DataFrame:
    """Find all title pairs with similar casts by Jaccard similarity. Casts are merged across a title's rows."""
    credits = titles.select(
        col("show_id").alias("set_id"),
        explode(distinct_entries("casts")).alias("member"),
    )
    return find_similar_sets(credits, min_similarity, min_shared).select(
        col("id_a").alias("show_id_a"),
        col("id_b").alias("show_id_b"),
        col("shared").cast("int").alias("shared_actors"),
        "similarity",
    )
