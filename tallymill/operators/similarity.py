"""Set similarity joins and fuzzy name matching without all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymill.operators.skew import skew_safe_join
from tallymill.sources.scratch import materialize

LARGEST_SORTED_SET = 100_000
ROWS_PER_BLOCK = 1_000


def find_similar_sets(
    memberships: DataFrame, min_similarity: Fraction, min_overlap: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least ``min_overlap`` shared members and ``min_similarity`` Jaccard similarity.

    ``memberships`` has the columns ``set_id`` and ``member``. The result is exact and has ``id_a`` < ``id_b``,
    ``shared`` and ``similarity``. Uses prefix filtering: qualifying sets must share one of the rarest
    members of each, so only those are joined and a frequent member alone generates no candidates
    (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    members = _rank_members_by_frequency(
        materialize(memberships.distinct()), min_overlap
    )
    candidates = materialize(
        _find_candidate_pairs(members, min_similarity, min_overlap)
    )

    smaller_set_members = members.select(col("set_id").alias("smaller"), "member")
    larger_set_members = members.select(col("set_id").alias("larger"), "member")
    overlaps = (
        skew_safe_join(smaller_set_members, candidates, ["smaller"])
        .join(larger_set_members, ["larger", "member"])
        .groupBy("smaller", "larger", "sizes")
        .agg(count("*").alias("shared"))
    )
    overlap, sizes = col("shared"), col("sizes")
    return overlaps.filter(
        _meets_overlap_thresholds(overlap, sizes, min_similarity, min_overlap)
    ).select(
        least("smaller", "larger").alias("id_a"),
        greatest("smaller", "larger").alias("id_b"),
        overlap,
        (overlap / (sizes - overlap)).alias("similarity"),
    )


def _meets_overlap_thresholds(
    overlap: Column, sizes: Column, min_similarity: Fraction, min_overlap: int
) -> Column:
    """Check the Jaccard and overlap thresholds using integer arithmetic. ``sizes`` is the sum of both set sizes."""
    is_similar = (
        overlap * min_similarity.denominator
        >= (sizes - overlap) * min_similarity.numerator
    )
    return is_similar & (overlap >= min_overlap)


def _rank_members_by_frequency(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Return the members that occur in multiple sets, with their set's ``size`` and their ``reach``.

    ``reach`` is the member's rank within its set by descending frequency, an upper bound on the overlap
    if no rarer member is shared. Sets too large to sort in one task use their size instead, which
    can only add candidates.
    """
    sizes = (
        memberships.groupBy("set_id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_overlap)
    )
    frequencies = (
        memberships.groupBy("member")
        .agg(count("*").alias("sets"))
        .filter(col("sets") > 1)
    )
    shared_members = skew_safe_join(memberships, frequencies, ["member"])
    with_sizes = skew_safe_join(shared_members, sizes, ["set_id"], probe=memberships)

    is_sortable = col("size") <= LARGEST_SORTED_SET
    frequency_window = Window.partitionBy(
        "set_id", when(~is_sortable, col("member"))
    ).orderBy(desc("sets"), "member")
    max_overlap = when(is_sortable, row_number().over(frequency_window)).otherwise(
        col("size")
    )
    return materialize(
        with_sizes.select("set_id", "member", "size", max_overlap.alias("reach"))
    )


def _find_candidate_pairs(
    members: DataFrame, min_similarity: Fraction, min_overlap: int
) -> DataFrame:
    """Find pairs of sets that share a member whose overlap bound (``reach``) meets the thresholds in both sets."""
    size, max_overlap = col("size"), col("reach")
    # In the best case, the smaller set is paired with one of equal size, and the larger with a subset of itself.
    smaller = members.filter(
        _meets_overlap_thresholds(max_overlap, size + size, min_similarity, min_overlap)
    )
    larger = members.filter(
        _meets_overlap_thresholds(
            max_overlap, size + max_overlap, min_similarity, min_overlap
        )
    )

    # Many near-duplicate sets can share one member, so split each member's rows into blocks to avoid join skew.
    block_counts = smaller.groupBy("member").agg(
        ceil(count("*") / ROWS_PER_BLOCK).alias("blocks")
    )
    set_info = struct("size", "set_id", "reach")
    smaller = skew_safe_join(smaller, block_counts, ["member"]).select(
        "member", pmod(xxhash64("set_id"), "blocks").alias("block"), set_info.alias("a")
    )
    larger = skew_safe_join(larger, block_counts, ["member"]).select(
        "member",
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        set_info.alias("b"),
    )
    sizes = col("a.size") + col("b.size")
    return (
        smaller.join(larger, ["member", "block"])
        .filter(col("a") < col("b"))
        .filter(
            _meets_overlap_thresholds(
                least("a.reach", "b.reach"), sizes, min_similarity, min_overlap
            )
        )
        .select(
            col("a.set_id").alias("smaller"),
            col("b.set_id").alias("larger"),
            sizes.alias("sizes"),
        )
        .distinct()
    )


def build_fuzzy_match_keys(names: DataFrame) -> DataFrame:
    """Build ``pattern`` hashes, and the ``length`` each represents, from a table of ``node`` and ``name``.

    Two names share a pattern if and only if they are within one edit: an insertion, deletion, substitution
    or adjacent transposition. A pattern is the name with a wildcard at the edit position, so all names that
    share it are within one edit of each other and can be grouped without pairwise comparison. The prefix
    and suffix around that position are cumulative hashes, so the cost is linear in the name length.
    """
    # The final match is empty and represents the position after the last character.
    char_array = regexp_extract_all("name", lit("(?s).?"), 0)
    characters = names.select("node", posexplode(char_array).alias("place", "here"))
    node_window = Window.partitionBy("node")
    ordered_window = node_window.orderBy("place")
    with_length = characters.withColumn("length", F.max("place").over(node_window))

    forward_hash = xxhash64("place", "here")
    reverse_hash = xxhash64(col("length") - col("place"), "here")
    suffix_hash = (
        bit_xor(reverse_hash)
        .over(node_window)
        .bitwiseXOR(bit_xor(reverse_hash).over(ordered_window))
    )
    with_hashes = with_length.withColumns(
        {
            "before": bit_xor(forward_hash)
            .over(ordered_window)
            .bitwiseXOR(forward_hash),
            "onward": suffix_hash.bitwiseXOR(reverse_hash),
            "next": lead("here").over(ordered_window),
        }
    ).withColumns(
        {
            "after": lead("onward").over(ordered_window),
            "after_next": lead("onward", 2).over(ordered_window),
        }
    )
    patterns_expr = """stack(3,
        xxhash64(before, onward), length + 1,
        nvl2(after, xxhash64(before, after), NULL), length,
        nvl2(after_next, xxhash64(before, least(here, next), greatest(here, next), after_next), NULL), length)"""
    return (
        with_hashes.selectExpr("node", f"{patterns_expr} AS (pattern, length)")
        .dropna()
        .distinct()
    )
