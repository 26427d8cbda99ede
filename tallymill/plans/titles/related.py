"""Find related titles by cosine similarity over IDF-weighted features.

A title's features (the ``trait`` column) are its directors, actors, genres and description words. A feature
that occurs in ``n`` of ``N`` titles has weight ``ln(1 + N / n)``, multiplied by the weight of its feature type.
Similarity is the cosine of two weighted feature vectors, so every shared feature contributes to the score.

The top-k search is exact. Each pair is scored under its highest-weighted shared feature as it is generated, so
only each title's top matches are materialized. Titles that share a rare feature are all compared pairwise. For
frequent features, a title's current matches set a score threshold, and candidates that cannot reach it are pruned:
the dot product is bounded by either title's suffix sum of squared weights from that feature on (``rest``).
Candidates are processed in random batches of increasing size. Each batch raises the threshold, and only a few
candidates in the next batch are expected to beat the top matches from such a sample.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    inline,
    isnull,
    lit,
    log1p,
    log2,
    lower,
    pmod,
    regexp_extract_all,
    row_number,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.lists import distinct_entries
from tallymill.operators.ranking import top_k_per_group, with_row_number
from tallymill.operators.skew import (
    ensure_min_parallelism,
    skew_safe_join,
    estimate_num_partitions,
)
from tallymill.sources.scratch import scratch_lease, store

FEATURE_TYPE_WEIGHTS = {"director": 1.2, "actor": 1.0, "genre": 1.0, "word": 0.4}

# A feature that occurs in more titles than this is considered frequent.
MAX_RARE_DOC_FREQ = 48

# Initial and maximum candidates per feature in a batch, and the growth factor of the cumulative candidate count.
INITIAL_BATCH_SIZE = 512
MAX_BATCH_SIZE = 200_000
BATCH_GROWTH_FACTOR = 8

# Similar candidates are grouped into blocks of this size, so a probe can prune a whole block at once.
BLOCK_SIZE = 64

# A pair is pruned before scoring if too much weight is missing from these (offset, length) ranges of later features.
# Blocks are checked against the first few ranges only. Both checks use bitmasks of MASK_WORDS 64-bit words.
LOOKAHEADS = ((1, 1), (2, 1), (3, 5), (8, 2))
BLOCK_LOOKAHEADS = 2
MASK_WORDS = 4

# Approximate ratio of in-memory size to stored size once vectors are exploded into postings.
_POSTING_EXPANSION_FACTOR = 60

# Relative tolerance on score thresholds, so that floating-point error cannot prune a tie.
_TOLERANCE = 1e-9


def extract_title_features(titles: DataFrame) -> DataFrame:
    """Return each distinct ``trait`` and its ``kind`` per ``show_id``. Duplicate ids use the longest record."""
    fields = ["director", "casts", "listed_in", "description"]
    longest = F.max(struct(F.length(concat_ws("", *fields)), *fields)).alias("listing")
    listings = ensure_min_parallelism(
        store(titles.groupBy("show_id").agg(longest).select("show_id", "listing.*"))
    )
    entries = {
        "director": distinct_entries("director"),
        "actor": distinct_entries("casts"),
        "genre": distinct_entries("listed_in"),
        "word": array_distinct(
            regexp_extract_all(lower("description"), lit(r"[\p{L}\p{N}]+"), 0)
        ),
    }
    by_kind = array(
        *(
            struct(lit(kind).alias("kind"), col.alias("entries"))
            for kind, col in entries.items()
        )
    )
    return (
        listings.select("show_id", inline(by_kind))
        .withColumn("entry", explode("entries"))
        .select("show_id", concat_ws(": ", "kind", "entry").alias("trait"), "kind")
    )


def find_related_titles(titles: DataFrame, k: int = 5) -> DataFrame:
    """Return up to ``k`` matches per title, with ``related_rank``, ``score`` and the top-weighted ``shared_trait``.

    The ranking covers all titles that share at least one feature. Ties are broken by ascending id.
    """
    with scratch_lease() as release_features:
        features = store(extract_title_features(titles))
    vocabulary = _compute_feature_weights(features)
    vectors = _build_vectors(features, vocabulary, max(MAX_RARE_DOC_FREQ, k))
    release_features()

    rare_matches = _materialize_top_k(_match_on_rare_features(vectors), k)
    queries = store(
        _build_probes(vectors, rare_matches, k, F.slice("popular", 1, 1)).select(
            *vectors.columns
        )
    )
    matches = _match_on_frequent_features(
        queries, vectors, rare_matches.join(queries, "show_id", "left_semi"), k
    )
    top_matches = rare_matches.join(queries, "show_id", "left_anti").unionByName(
        matches
    )

    feature_names = vocabulary.select(
        F.col("number").alias("trait"), F.col("trait").alias("shared_trait")
    )
    enriched = skew_safe_join(
        top_matches, feature_names, ["trait"], "left", probe=matches
    )
    return enriched.select(
        "show_id", "related_rank", "related_show_id", "score", "shared_trait"
    )


def _compute_feature_weights(features: DataFrame) -> DataFrame:
    """Compute each feature's document frequency (``holders``), squared weight (``evidence``) and id (``number``).

    Ids are assigned in ascending order of weight.
    """
    doc_freqs = features.groupBy("trait", "kind").agg(count("*").alias("holders"))
    num_titles = features.agg(count_distinct("show_id")).scalar()
    type_weight = coalesce(
        *(
            when(F.col("kind") == kind, weight)
            for kind, weight in FEATURE_TYPE_WEIGHTS.items()
        )
    )
    weighted = doc_freqs.withColumn(
        "evidence", (type_weight * log1p(num_titles / F.col("holders"))) ** 2
    )
    numbered = with_row_number(weighted.drop("kind"), ["evidence", "trait"], "number")
    return store(numbered.withColumn("number", F.col("number").cast("int")))


def _build_vectors(
    features: DataFrame, vocabulary: DataFrame, max_rare_freq: int
) -> DataFrame:
    """Build a sparse vector per title: its ``norm``, feature ids (``traits``) and squared weights (``evidence``).

    The arrays are sorted by descending weight and omit features unique to one title.
    ``rare`` and ``popular`` hold the array indices of the rare and frequent features.
    """
    weighted = skew_safe_join(features.drop("kind"), vocabulary, ["trait"])
    sorted_features = sort_array(
        collect_list(struct("number", "evidence", "holders")), asc=False
    )
    grouped = (
        weighted.repartition(
            estimate_num_partitions(features, _POSTING_EXPANSION_FACTOR), "show_id"
        )
        .groupBy("show_id")
        .agg(sorted_features.alias("all"))
    )
    grouped = grouped.withColumn(
        "shareable", F.filter("all", lambda x: x["holders"] > 1)
    )

    def feature_indices(is_rare: bool) -> Column:
        indices = transform(
            "shareable",
            lambda x, i: when((x["holders"] <= max_rare_freq) == is_rare, i),
        )
        return array_compact(indices)

    return store(
        grouped.select(
            "show_id",
            sqrt(_array_sum("all.evidence")).alias("norm"),
            F.col("shareable.number").alias("traits"),
            F.col("shareable.evidence").alias("evidence"),
            feature_indices(True).alias("rare"),
            feature_indices(False).alias("popular"),
        )
    )


def _match_on_rare_features(vectors: DataFrame) -> DataFrame:
    """Score all pairs whose highest-weighted shared feature is rare, and return them in both directions."""
    posting_lists = (
        _build_postings(vectors, "rare")
        .repartition(
            estimate_num_partitions(vectors, _POSTING_EXPANSION_FACTOR), "trait"
        )
        .groupBy("trait")
        .agg(
            collect_list(struct("show_id", "norm", "traits", "evidence")).alias(
                "holders"
            )
        )
    )
    pairs = posting_lists.withColumn("other", explode("holders")).select(
        "trait", "other", inline("holders")
    )
    scored = _score_pairs(pairs.filter(F.col("show_id") < F.col("other.show_id")))
    both_directions = "stack(2, show_id, related_show_id, related_show_id, show_id) AS (show_id, related_show_id)"
    return scored.selectExpr(both_directions, "score", "trait")


def _match_on_frequent_features(
    queries: DataFrame, vectors: DataFrame, matches: DataFrame, k: int
) -> DataFrame:
    """Merge ``matches`` with pairs whose highest-weighted shared feature is frequent, keeping the top ``k``."""

    def update_top_k(pairs: DataFrame) -> DataFrame:
        is_better = struct(-F.col("score"), "related_show_id") < struct(
            -F.col("bar"), "last"
        )
        new_matches = (
            _score_pairs(pairs, "bar", "last")
            .filter(isnull("bar") | is_better)
            .drop("bar", "last")
        )
        return _materialize_top_k(
            matches.drop("related_rank").unionByName(new_matches), k, has_repeats=True
        )

    # Seed each query's threshold from the lowest-norm titles that share its highest-weighted frequent feature.
    postings = _build_postings(ensure_min_parallelism(vectors), "popular").select(
        "show_id", "trait", "place", "norm"
    )
    lowest_norm = top_k_per_group(
        postings, ["trait"], ["norm", "show_id"], k + 1, "plainness"
    )
    seeds = lowest_norm.join(vectors.select("show_id", "traits"), "show_id").select(
        "trait", _candidate_struct().alias("other")
    )
    initial_probes = _build_probes(queries, matches, k, F.slice("popular", 1, 1))
    matches = update_top_k(skew_safe_join(initial_probes, store(seeds), ["trait"]))

    candidates = _build_candidate_postings(
        vectors, postings, _build_probes(queries, matches, k, "popular"), k
    )
    for in_batch in _iter_batch_filters(candidates):
        matches = update_top_k(
            _find_candidate_pairs(
                _build_probes(queries, matches, k, "popular"),
                candidates.filter(in_batch),
            )
        )
    return matches


def _build_postings(vectors: DataFrame, indices: Column | str) -> DataFrame:
    """Explode vectors to one row per feature index (``place``), with the suffix sum of ``evidence`` as ``rest``."""
    suffix_sum = _array_sum(F.slice("evidence", F.col("place") + 1, size("evidence")))
    exploded = vectors.withColumn("place", explode(indices))
    return exploded.withColumns({"trait": get("traits", "place"), "rest": suffix_sum})


def _build_probes(
    vectors: DataFrame, matches: DataFrame, k: int, indices: Column | str
) -> DataFrame:
    """Return the postings that could still improve on a title's k-th match (id ``last``, score ``bar``).

    A candidate needs a dot product of at least ``needed`` times its own norm.
    Titles with fewer than ``k`` matches accept any candidate.
    """
    thresholds = matches.filter(F.col("related_rank") == k).selectExpr(
        "show_id", "score AS bar", "related_show_id AS last"
    )
    queries = vectors.repartition(
        estimate_num_partitions(vectors, _POSTING_EXPANSION_FACTOR), "show_id"
    ).join(thresholds, "show_id", "left")
    queries = queries.withColumn(
        "needed", zeroifnull("bar") * (1 - _TOLERANCE) * F.col("norm")
    )
    return _build_postings(queries, indices).filter(sqrt("rest") >= F.col("needed"))


def _build_candidate_postings(
    vectors: DataFrame, postings: DataFrame, probes: DataFrame, k: int
) -> DataFrame:
    """Return the ``postings`` that could reach the threshold of at least one of the ``probes``.

    Titles with identical ``traits`` arrays rank in the same order for every query, by norm and id. Any beyond the
    first ``k + 1`` are always outranked by ``k`` others, so they receive matches but are pruned as candidates.
    """
    feature_bounds = probes.groupBy("trait").agg(
        F.min(F.col("needed") / F.col("rest")).alias("strictness")
    )
    eligible = (
        skew_safe_join(postings, store(feature_bounds), ["trait"])
        .filter(F.col("norm") * F.col("strictness") <= 1)
        .groupBy("show_id")
        .agg(collect_list("place").alias("wanted"))
    )
    top_vectors = top_k_per_group(
        vectors.join(eligible, "show_id"),
        ["traits"],
        ["norm", "show_id"],
        k + 1,
        "copy",
    )
    masks = _build_bitmask_columns("traits")
    candidates = _build_postings(top_vectors.withColumns(masks), "wanted")
    next_feature = get("traits", F.col("place") + 1).alias("next_trait")
    return store(
        candidates.select(
            "trait", next_feature, "show_id", "norm", "traits", "rest", *masks
        )
    )


def _iter_batch_filters(candidates: DataFrame) -> Iterator[Column]:
    """Yield predicates that split the candidates by hash into batches of increasing size."""
    [(max_postings,)] = (
        candidates.groupBy("trait").count().agg(zeroifnull(F.max("count"))).collect()
    )
    bucket = pmod(xxhash64("show_id"), lit(max_postings))
    start, end = 0, INITIAL_BATCH_SIZE
    while start < max_postings:
        yield bucket.between(start, end - 1)
        start = end
        end = min(end * BATCH_GROWTH_FACTOR, end + MAX_BATCH_SIZE)


def _find_candidate_pairs(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each probe on ``trait`` to the candidates (``other``) that could reach its score threshold."""
    masks = list(_build_bitmask_columns("traits"))
    window = Window.partitionBy("trait").orderBy(
        floor(2 * log2("norm")), "next_trait", "norm", "show_id"
    )
    blocks = candidates.withColumn(
        "block", ceil(row_number().over(window) / BLOCK_SIZE)
    ).groupBy("trait", "block")
    blocks = blocks.agg(
        struct(
            F.min("norm").alias("norm"), *(bit_or(name).alias(name) for name in masks)
        ).alias("best_case"),
        F.max(F.col("rest") / F.col("norm")).alias("reach"),
        collect_list(_candidate_struct(*masks)).alias("others"),
    )
    lookahead_cols = {}
    for i, (offset, length) in enumerate(LOOKAHEADS):
        start = F.col("place") + 1 + offset
        lookahead_cols |= _build_bitmask_columns(
            F.slice("traits", start, length), f"run{i}_"
        )
        lookahead_cols[f"run{i}_least"] = zeroifnull(
            array_min(F.slice("evidence", start, length))
        )

    def can_reach_threshold(other: str, num_lookaheads: int) -> Column:
        """Check an upper bound on the dot product against the threshold.

        Each bit missing from the candidate's mask implies a missing feature, which costs at least
        the minimum squared weight in its lookahead range.
        """

        def count_missing_bits(i: int) -> Column:
            return sum(
                bit_count(bitwise_not(f"{other}.{n}").bitwiseAND(F.col(f"run{i}_{n}")))
                for n in masks
            )

        missing_weight = sum(
            count_missing_bits(i) * F.col(f"run{i}_least")
            for i in range(num_lookaheads)
        )
        return F.col("rest") - missing_weight >= F.col("needed") * F.col(
            f"{other}.norm"
        )

    return (
        skew_safe_join(
            probes.drop("rare", "popular").withColumns(lookahead_cols),
            blocks,
            ["trait"],
        )
        .filter(
            (F.col("reach") >= F.col("needed"))
            & can_reach_threshold("best_case", BLOCK_LOOKAHEADS)
        )
        .withColumn("other", explode("others"))
        .filter(can_reach_threshold("other", len(LOOKAHEADS)))
    )


def _build_bitmask_columns(
    features: Column | str, prefix: str = ""
) -> dict[str, Column]:
    """Build bitmask columns with one bit set per feature. Different features may collide on the same bit."""

    def build_word(index: int) -> Column:
        word_features = F.filter(
            features, lambda feature: shiftright(feature, 6) % MASK_WORDS == index
        )
        zero = lit(0).cast("long")
        one = lit(1).cast("long")
        bits = aggregate(
            word_features,
            zero,
            lambda acc, x: acc.bitwiseOR(call_function("shiftleft", one, x)),
        )
        return coalesce(bits, zero)

    return {f"{prefix}mask{index}": build_word(index) for index in range(MASK_WORDS)}


def _score_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the cosine ``score`` of each pair, keeping rows where ``trait`` is the top-weighted shared feature."""
    # Exploding a one-element array stops the optimizer from inlining the expression into every filter
    # or evaluating it before cheaper filters.
    common = explode(array(array_intersect("traits", "other.traits")))
    with_common = pairs.filter(F.col("show_id") != F.col("other.show_id")).withColumn(
        "common", common
    )
    shared_weights = transform(
        "common",
        lambda feature: F.col("evidence")[array_position("traits", feature) - 1],
    )
    score = explode(
        array(_array_sum(shared_weights) / (F.col("norm") * F.col("other.norm")))
    )
    return with_common.filter(get("common", 0) == F.col("trait")).select(
        "show_id",
        F.col("other.show_id").alias("related_show_id"),
        score.alias("score"),
        "trait",
        *extra_cols,
    )


def _materialize_top_k(
    scored: DataFrame, k: int, has_repeats: bool = False
) -> DataFrame:
    """Materialize the top ``k`` matches per title, numbered by ``related_rank``.

    Set ``has_repeats`` to deduplicate matches first. This assumes each match appears at most twice.
    """
    order = [desc("score"), "related_show_id"]
    if has_repeats:
        scored = (
            top_k_per_group(scored, ["show_id"], order, 2 * k, "related_rank")
            .drop("related_rank")
            .distinct()
        )
    return store(top_k_per_group(scored, ["show_id"], order, k, "related_rank"))


def _candidate_struct(*extra_cols: str) -> Column:
    return struct("show_id", "norm", "traits", *extra_cols)


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
