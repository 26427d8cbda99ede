"""Mix sources to target weights by pivotal sampling (dependent rounding), using only DataFrame operations.

A source with a sampling rate of 1.4 contributes every document once, plus an extra copy with probability 0.4.
Independent Bernoulli sampling would miss the target by many documents. Instead, probability mass is randomly
transferred between two undecided documents at a time until one of them reaches 0 or 1. This preserves each
document's expected copy count and the pair's expected word count, and leaves only one document per source to
round. Pairing runs as a tree reduction with a few dozen documents per node, regardless of source size.

A document's size is its word count, or 0 for a null text. A null source is treated like any other. Rows with
the same ``doc_id``, ``source`` and ``text`` are all counted, and are sampled as a unit. Sampling is
deterministic given the rows and the seed, so reruns and task retries produce the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.tables import to_keyed_rows, store
from tallymill.llm.words import WORD_PATTERN
from tallymill.operators.merging import union_all
from tallymill.operators.ranking import with_row_number
from tallymill.operators.skew import skew_safe_join


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, with at most ``max_copies`` of each document.

    ``fan_in`` is the mean number of undecided documents per node of the reduction tree.
    """

    volume: float = 1.5
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "volume must be at least 0, max_copies at least 1 and fan_in at least 2"
            )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    numbered = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", get(lit([float(weight) for weight in weights]), index).alias("weight")
    )


def draw(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` and sampled ``copies``, with ``source_size`` and ``target``.

    ``weights`` has the columns ``source`` and ``weight``; sources without a positive weight get no copies. A
    source's sampled word count differs from its target by at most half a document, including its duplicate rows.
    """
    return _sample_copy_counts(docs, weights, config).drop("lot")


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row, with all its columns, according to its copy count from :func:`draw`."""
    sampled = _sample_copy_counts(docs, weights, config).filter(col("copies") > 0)
    copy_counts = store(
        sampled.select(struct("source", "lot").alias("key"), "copies").distinct()
    )
    keyed_rows = to_keyed_rows(docs, struct("source", _sampling_key(config)))
    return skew_safe_join(keyed_rows, copy_counts, ["key"]).select(
        inline(array_repeat("row", col("copies")))
    )


def allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count to a materialized DataFrame of ``source_size`` and ``weight``.

    Words are allocated in proportion to weight. Sources that would exceed ``max_copies`` are capped and the
    remainder is redistributed, until no more reach their cap. The sources are never collected to the driver.
    """
    limit = col("source_size") * float(config.max_copies)
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (limit <= weight * words_per_weight)
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * config.volume
            - F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(limit, weight * words_per_weight))
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _sample_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    rows = store(
        docs.select("doc_id", "source", word_count.alias("size"), _sampling_key(config))
    )
    source_totals = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = store(
        union_all([source_totals, source_weights], pad=True)
        .groupBy("source")
        .agg(
            *(
                greatest(F.max(name), lit(0)).alias(name)
                for name in ("source_size", "n_rows", "weight")
            )
        )
    )

    with_targets = skew_safe_join(
        rows, allocate_source_targets(sources, config), ["source"], match_nulls=True
    )
    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    undecided = (
        with_targets.filter((col("size") > 0) & (sampling_rate % 1 > 0))
        .groupBy("source", "lot")
        .agg(
            F.sum("size").alias("size"),
            (F.sum("size") * F.max(sampling_rate % 1)).alias("mass"),
        )
    )
    extra_copies = _round_in_tree(
        undecided, sources.agg(F.max("n_rows")).first()[0] or 0, config
    )
    sampled = skew_safe_join(
        with_targets,
        extra_copies,
        ["source", "lot"],
        "left",
        match_nulls=True,
        probe=rows,
    )
    copies = (floor(sampling_rate) + zeroifnull("extra")).cast("int")
    return sampled.select(
        "doc_id",
        "source",
        "size",
        copies.alias("copies"),
        "source_size",
        "target",
        "lot",
    )


def _sampling_key(config: MixConfig) -> Column:
    """Return a seeded hash that identifies a row and assigns it to a node of the reduction tree."""
    return xxhash64(lit(config.seed), "doc_id", "text").alias("lot")


def _round_in_tree(
    undecided: DataFrame, max_source_rows: int, config: MixConfig
) -> DataFrame:
    """Return the ``source`` and sampling key (``lot``) of the documents selected for an ``extra`` copy.

    A document's ``mass`` is its ``size`` times the probability of that copy. Each node resolves all but one
    of its documents and passes that one to its parent. The last one, at a source's root, is rounded to the
    nearest copy count. Large documents are paired first, so that the last one is usually small.
    """
    n_nodes = 1
    while n_nodes * config.fan_in < max_source_rows:
        n_nodes *= config.fan_in

    selected = []
    while n_nodes:
        candidates = sort_array(collect_list(struct("size", "lot", "mass")), asc=False)
        outcome = _run_pivotal_sampling(
            candidates, lit(f"{config.seed} {n_nodes}")
        ).alias("outcome")
        level = store(
            undecided.groupBy("source", pmod("lot", lit(n_nodes)))
            .agg(outcome)
            .select("source", "outcome")
        )
        selected.append(level.select("source", explode("outcome.winners").alias("lot")))
        undecided = level.select("source", "outcome.holder.*")
        n_nodes //= config.fan_in
    selected.append(
        undecided.filter(2 * col("mass") >= col("size")).select("source", "lot")
    )
    return union_all(selected).withColumn("extra", lit(1))


def _run_pivotal_sampling(candidates: Column, salt: Column) -> Column:
    """Reduce the candidates to one undecided pivot (``holder``) and the keys selected for a copy (``winners``)."""

    def merge_candidate(state: Column, candidate: Column) -> Column:
        pivot = state["holder"]
        selected = state["winners"]
        mass = pivot["mass"] + candidate["mass"]
        min_mass = greatest(mass - candidate["size"], lit(0.0))
        max_mass = least(mass, pivot["size"])
        uniform_sample = (
            shiftrightunsigned(xxhash64(salt, candidate["lot"]), 11) / 2.0**53
        )

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            remainder = donor.withField("mass", mass - recipient["size"])
            rounded_up = _build_sampling_state(
                remainder, array_append(selected, recipient["lot"])
            )
            return when(mass >= recipient["size"], rounded_up).otherwise(
                _build_sampling_state(recipient.withField("mass", mass), selected)
            )

        favours_pivot = (
            uniform_sample * (max_mass - min_mass) < pivot["mass"] - min_mass
        )
        return when(favours_pivot, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    initial_state = _build_sampling_state(candidates[0], array().cast("array<long>"))
    return aggregate(
        F.slice(candidates, 2, size(candidates)), initial_state, merge_candidate
    )


def _build_sampling_state(pivot: Column, selected: Column) -> Column:
    return struct(pivot.alias("holder"), selected.alias("winners"))
