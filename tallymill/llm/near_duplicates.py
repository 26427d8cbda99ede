"""Near-duplicate detection using Order MinHash, verified by banded alignment.

Exact duplicates map to a single *node*. Nodes with a matching sketch share an LSH *bucket*, and clusters are
the connected components of similar pairs within buckets. Buckets are never capped or exploded into all pairs:

1. Every member is aligned with its bucket's leader, which resolves a group of near-duplicates in linear time.
2. An oversized bucket that is still unresolved typically comes from a passage shared by unrelated texts. Its
   members are rebucketed by their rarest shingles (prefix filtering), which loses no similar pairs.
3. The remaining buckets are split into blocks. Each task compares two blocks and returns only edges that merge
   two clusters. Blocks that already belong to the same cluster are never compared.

Matching ignores case and whitespace, and all texts without words, including nulls, form one cluster. Rows
with the same ``doc_id`` and ``text`` count as one document. Null ids sort last.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallymill.llm import order_minhash
from tallymill.llm.arrays import to_numpy
from tallymill.llm.batches import map_texts
from tallymill.llm.components import label_components
from tallymill.llm.tables import left_join_lookup, store, text_digest
from tallymill.operators.merging import split_by_bloom_filter
from tallymill.operators.skew import skew_safe_join

# A text occupies one slot in a block per this many shingles, with a minimum of one slot.
SHINGLES_PER_PLACE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching texts whose similarity over ``shingle_words``-word shingles is at least ``threshold``.

    Each of the ``sketches`` holds ``samples`` shingles. With the defaults, a pair exactly at the threshold has a
    false negative rate of about 3 in 100,000. ``block_size`` only affects how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketches: int = 20
    samples: int = 4
    block_size: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.sketches, self.samples, self.block_size) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes at least 1"
            )


def cluster_documents(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, its cluster's smallest id as ``cluster_id``, and whether it is ``kept``."""
    return _assign_clusters(docs, config).select("doc_id", "cluster_id", "kept")


def deduplicate_documents(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row, with all its columns, for each document that :func:`cluster_documents` marks as ``kept``."""
    duplicates = _assign_clusters(docs, config).filter(
        ~col("kept") | (col("n_rows") > 1)
    )
    keep_flags = store(duplicates.select(struct("node", "doc_id").alias("key"), "kept"))
    rows = left_join_lookup(
        docs, struct(text_digest().alias("node"), "doc_id"), keep_flags
    )
    retained_rows = rows.filter(isnull("kept")).select("row")
    if not keep_flags.filter("kept").isEmpty():
        deduplicated_rows = (
            rows.filter("kept")
            .groupBy("key")
            .agg(min_by("row", to_json("row")).alias("row"))
        )
        retained_rows = retained_rows.union(deduplicated_rows.select("row"))
    return retained_rows.select("row.*")


def _assign_clusters(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> list[np.ndarray]:
        sequences = order_minhash.shingle_sequences(texts, config.shingle_words)
        return [
            order_minhash.compute_sketches(seq, config.sketches, config.samples)
            for seq in sequences
        ]

    buckets = map_texts(sketch_texts, "array<long>", "text")
    sketches = store(
        docs.select("doc_id", text_digest().alias("node"), buckets.alias("buckets"))
    )
    members = _find_candidate_buckets(sketches)
    sequences = _fetch_sequences(docs, members.select("node"), config)

    labels = label_components(_link_to_leaders(members, sequences, config))
    unresolved = _split_oversized_buckets(
        _find_unresolved_buckets(members, sequences, labels), sequences, config
    )
    block_edges = _link_in_blocks(unresolved, sequences, config)
    labels = label_components(
        store(labels.toDF("node", "neighbour").union(block_edges))
    )

    documents = sketches.groupBy("node", "doc_id").agg(count("*").alias("n_rows"))
    documents = store(_with_component(documents, labels, probe=sketches))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "node")
    representatives = documents.groupBy("component").agg(
        F.min(sort_key).alias("keeper")
    )
    return skew_safe_join(documents, representatives, ["component"]).withColumns(
        {"cluster_id": col("keeper.doc_id"), "kept": sort_key == col("keeper")}
    )


def _with_component(
    nodes: DataFrame, labels: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    labelled = skew_safe_join(nodes, labels, ["node"], "left", probe=probe)
    return labelled.withColumn("component", coalesce("component", "node"))


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for multi-node buckets. The leader has the most LSH collisions."""
    entries = sketches.dropDuplicates(["node"]).select(
        "node", explode("buckets").alias("bucket")
    )
    sizes = store(entries.groupBy("bucket").count().filter(col("count") > 1))
    _, candidates = split_by_bloom_filter(entries, sizes.select("bucket"))
    n_collisions = F.sum("count").over(Window.partitionBy("node"))
    members = store(
        skew_safe_join(store(candidates), sizes, ["bucket"]).select(
            "bucket", "node", n_collisions.alias("mates")
        )
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("mates", "node"))["node"].alias("leader")
    )
    return store(skew_safe_join(members.drop("mates"), leaders, ["bucket"]))


def _fetch_sequences(
    docs: DataFrame, nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return ``shingles`` and their ``length`` for the given nodes. A Bloom filter avoids shuffling other texts."""

    def encode_shingles(texts: pa.Array) -> list[bytes]:
        return [
            seq.tobytes()
            for seq in order_minhash.shingle_sequences(texts, config.shingle_words)
        ]

    _, candidates = split_by_bloom_filter(
        docs.select(text_digest().alias("node"), "text"), nodes
    )
    sequences = candidates.select(
        "node", map_texts(encode_shingles, "binary", "text").alias("shingles")
    ).dropDuplicates(["node"])
    return store(sequences.withColumn("length", (length("shingles") / 4).cast("int")))


def _decode_shingles(shingles: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(encoded.as_buffer(), "<u4") for encoded in shingles]


def _link_to_leaders(
    members: DataFrame, sequences: DataFrame, config: MinHashConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def are_similar(node_shingles: pa.Array, leader_shingles: pa.Array) -> pa.Array:
        pairs = zip(_decode_shingles(node_shingles), _decode_shingles(leader_shingles))
        return pa.array(
            [order_minhash.are_similar(a, b, config.threshold) for a, b in pairs],
            pa.bool_(),
        )

    pairs = (
        members.filter(col("node") != col("leader")).select("node", "leader").distinct()
    )
    leader_sequences = sequences.select(
        col("node").alias("leader"), col("shingles").alias("leading")
    )
    joined = skew_safe_join(
        pairs.join(sequences, "node"), leader_sequences, ["leader"], probe=members
    )
    return store(
        joined.filter(are_similar("shingles", "leading")).select(
            "node", col("leader").alias("neighbour")
        )
    )


def _find_unresolved_buckets(
    members: DataFrame, sequences: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the non-leader members of buckets in which those members still span multiple components."""
    nodes = _with_component(sequences.select("node", "length"), labels)
    non_leaders = store(
        members.filter(col("node") != col("leader")).drop("leader").join(nodes, "node")
    )
    bucket_stats = non_leaders.groupBy("bucket").agg(
        count("*").alias("crowd"), count_distinct("component").alias("n")
    )
    return store(
        skew_safe_join(
            non_leaders, bucket_stats.filter(col("n") > 1).drop("n"), ["bucket"]
        )
    )


def _split_oversized_buckets(
    members: DataFrame, sequences: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Split buckets too large for one task by prefix filtering, wherever that loses no similar pairs.

    With shingles sorted by ascending frequency, two similar texts must share one in their prefixes, the first
    ``1 - threshold`` of each. Each text is therefore added to a bucket for every rare shingle in its prefix,
    and is removed from its oversized buckets if its entire prefix is rare.
    """
    is_oversized = col("crowd") > 2 * config.block_size
    if members.filter(is_oversized).isEmpty():
        return members.drop("crowd")

    @arrow_udf("array<long>")
    def hash_shingles(shingles: pa.Array) -> pa.Array:
        hashes = [
            order_minhash.hash_occurrences(seq).view(np.int64)
            for seq in _decode_shingles(shingles)
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    candidates = (
        members.filter(is_oversized)
        .select("node", "component")
        .distinct()
        .join(sequences, "node")
    )
    postings = store(
        candidates.select(
            "node",
            explode(hash_shingles("shingles")).alias("bucket"),
            "length",
            "component",
        )
    )
    rare_shingles = (
        postings.groupBy("bucket")
        .count()
        .filter(col("count") <= max(2, config.block_size // 16))
    )
    rank = row_number().over(Window.partitionBy("node").orderBy("count", "bucket"))
    prefix_length = floor(col("length") * (1 - config.threshold) + 1e-6) + 1
    ranked = skew_safe_join(postings, rare_shingles, ["bucket"]).withColumn(
        "to_go", prefix_length - rank
    )
    prefixes = store(ranked.filter(col("to_go") >= 0))

    remaining = members.filter(is_oversized).join(
        prefixes.filter(col("to_go") == 0), "node", "left_anti"
    )
    rebucketed = prefixes.filter(col("count") > 1).select(*postings.columns)
    return store(
        members.filter(~is_oversized)
        .unionByName(remaining)
        .drop("crowd")
        .unionByName(rebucketed)
    )


def _link_in_blocks(
    members: DataFrame, sequences: DataFrame, config: MinHashConfig
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch["texts"]:
                nodes, components, shingles = cell.values.flatten()
                groups = to_numpy(components.dictionary_encode().indices)
                if edges := list(
                    order_minhash.find_spanning_edges(
                        _decode_shingles(shingles), groups, config.threshold
                    )
                ):
                    yield pa.record_batch(
                        [nodes.take(indices) for indices in np.transpose(edges)],
                        ["node", "neighbour"],
                    )

    texts = sort_array(collect_list(struct("node", "component", "shingles"))).alias(
        "texts"
    )
    cells = (
        _deal_to_cells(members, config.block_size)
        .join(sequences, "node")
        .repartition("cell")
        .groupBy("cell")
    )
    return (
        cells.agg(texts)
        .select("texts")
        .mapInArrow(find_edges, "node binary, neighbour binary")
    )


def _deal_to_cells(members: DataFrame, block_size: int) -> DataFrame:
    """Assign members to cells of about two blocks, so every cross-component pair in a bucket shares a ``cell``.

    The blocks of a bucket's largest component, its core, are numbered last and paired only with non-core
    blocks. Buckets with identical members are deduplicated.
    """
    load = F.sum(greatest("length", lit(SHINGLES_PER_PLACE))).alias("load")
    components = members.groupBy("bucket", "component").agg(
        load, bit_xor(xxhash64("node")).alias("roster")
    )
    buckets = components.groupBy("bucket").agg(
        F.sum("load").alias("load"),
        F.max(struct("load", "component")).alias("core"),
        bit_xor("roster").alias("roster"),
    )
    plans = (
        buckets.filter("load > core.load")
        .groupBy("roster")
        .agg(F.min(struct(*buckets.columns)).alias("plan"))
    )

    capacity = block_size * SHINGLES_PER_PLACE
    n_non_core = ceil(expr("load - core.load") / capacity)
    n_core = ceil(col("core.load") / capacity)
    in_core = col("component") == col("core.component")
    member_hash = xxhash64("bucket", "node")
    block = when(in_core, n_non_core + pmod(member_hash, n_core)).otherwise(
        pmod(member_hash, n_non_core)
    )
    other_blocks = array_remove(
        sequence(lit(0), when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1),
        block,
    )
    cells = transform(
        other_blocks,
        lambda other: xxhash64("bucket", least(block, other), greatest(block, other)),
    )
    cells = when(col("load") <= 2 * capacity, array("bucket")).otherwise(cells)
    members_with_plan = skew_safe_join(members, plans.select("plan.*"), ["bucket"])
    return members_with_plan.select("node", "component", explode(cells).alias("cell"))
