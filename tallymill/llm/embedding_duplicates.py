"""Near-duplicate vectors by a forest of random-projection trees with spill.

Every node of a tree splits its vectors by a random hyperplane of its own, and those close to the plane go
down both sides. A plane is derived from the number of its node, so no tree is stored or broadcast and
each task routes its own vectors. The vectors of a leaf are compared exactly, in blocks of bounded size.

Exact copies are routed once. A pair counts only in the first leaf that it shares, so a task returns
counts and a star around each group that it finds, and pairs are never written out. A crowd of near copies is
first gathered into cliques, whose members are known to be linked and are only compared with outsiders.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    lpad,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.arrays import mix64, to_numpy
from tallymill.llm.components import find_component_roots, label_components
from tallymill.llm.tables import store
from tallymill.llm.vectors import find_cliques, batch_by_dimension, normalize_vectors
from tallymill.operators.merging import union_all
from tallymill.operators.skew import skew_safe_join
from tallymill.sources.scratch import scratch_lease

# If unrelated vectors are more alike than this, deeper trees cost more than the larger leaves that they avoid.
_MAX_MEAN_COSINE = 0.75

# A leaf is searched for cliques if it holds more than this many blocks.
_CROWDED_BLOCKS = 4


@dataclass(frozen=True)
class ForestConfig:
    """Vectors are linked from a cosine of ``threshold`` on.

    The trees are deep enough for leaves of about ``leaf_size`` vectors, and so many that a pair right at the
    threshold shares a leaf with probability ``recall``; closer pairs are likelier to. A vector goes down both
    sides of a plane if it lies within ``spill`` standard deviations of it.
    """

    threshold: float = 0.95
    recall: float = 0.999
    spill: float = 0.1
    leaf_size: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 <= self.spill < 1
            and self.leaf_size > 0
        ):
            raise ValueError(
                "threshold, recall and spill must lie between 0 and 1, and leaf_size be positive"
            )

    @property
    def block_size(self) -> int:
        """The most vectors of one leaf that are compared as a whole."""
        return 2 * self.leaf_size

    def shape(self, n_vectors: int, mean_cosine: float) -> tuple[int, int]:
        """The number of trees and their depth."""
        if n_vectors <= self.leaf_size:
            return 1, 0
        stay_together = _bivariate_normal_tail(
            -self.spill, min(mean_cosine, _MAX_MEAN_COSINE)
        ) / NormalDist().cdf(self.spill)
        depth = math.ceil(math.log(self.leaf_size / n_vectors, stay_together))
        missed_by_tree = (
            1 - (1 - 2 * _bivariate_normal_tail(self.spill, -self.threshold)) ** depth
        )
        return (
            math.ceil(math.log(1 - self.recall, max(missed_by_tree, 1 - self.recall))),
            depth,
        )


def cluster_embeddings(
    vectors: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """For each row its ``vec_id``, ``n_links``, ``component_id`` and ``kept``, by the cosine of ``embedding``.

    ``n_links`` counts the other rows that it is linked to directly. ``component_id`` is the smallest id that
    links lead to, its own included, and the rows with that id are ``kept``. Cosines are computed in double
    precision. A vector links with nothing if it is null, empty or zero, or holds null or a value that is not
    finite, and never with one of another length. Repeated rows are linked to each other. A null id is
    the ``component_id`` only where there is no other.
    """
    named = vectors.select(
        "vec_id", "embedding", _fingerprint(col("embedding")).alias("node")
    )
    rows = store(named.drop("embedding"))
    different, overfull, trees = _build_leaf_index(
        named.filter(isnotnull("node")), forest
    )
    waves = (
        cells.groupBy("leaf", "low", "high")
        for cells in _deal_to_cells(different, overfull, forest, trees)
    )
    layout = "node binary, neighbour binary, n long"
    found = union_all(
        store(
            wave.applyInArrow(
                lambda cell: _compare_leaf_vectors(cell, forest.threshold), layout
            )
        )
        for wave in waves
    )

    links = found.select("node", "neighbour").union(different.select("node", "clique"))
    labels = label_components(
        store(links.filter(col("node") != col("neighbour")).distinct())
    )
    nodes = store(
        different.join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
        .join(labels, "node", "left")
        .select(
            "node",
            "first_id",
            (zeroifnull("n") + coalesce("clique_rows", "copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component_id = coalesce("component_id", "vec_id")
    return skew_safe_join(
        rows, skew_safe_join(nodes, smallest, ["component"]), ["node"], "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _fingerprint(vector: Column) -> Column:
    """Sixteen bytes that exact copies share, or null for a vector without a direction."""
    is_usable = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    halves = (lpad(F.hex(xxhash64(lit(seed), vector)), 16, "0") for seed in range(2))
    return when(is_usable, unhex(concat(*halves)))


def _bivariate_normal_tail(level: float, correlation: float) -> float:
    """The probability that two correlated standard normal variables both exceed ``level``."""
    normal, step = NormalDist(), 0.002
    other = NormalDist(0, math.sqrt(1 - correlation**2))
    return sum(
        step * normal.pdf(x) * other.cdf(correlation * x - level)
        for x in np.arange(level + step / 2, 8, step)
    )


def _mean_cosine(vectors: DataFrame, n_vectors: int) -> float:
    """The mean cosine of all pairs, which is the squared length of the mean direction."""
    norm = sqrt(aggregate("embedding", lit(0.0), lambda total, x: total + F.pow(x, 2)))
    # Passing the norm through a generator keeps it from being computed again for every component.
    spread = vectors.select(explode(array(norm)).alias("norm"), "embedding")
    axes = spread.select("norm", posexplode("embedding")).groupBy("pos")
    means = axes.agg(
        (F.sum(try_divide("col", "norm")) / max(n_vectors, 1)).alias("mean")
    )
    return means.agg(F.sum(F.pow("mean", 2))).first()[0] or 0.0


def _route_to_leaves(named: DataFrame, forest: ForestConfig) -> tuple[DataFrame, int]:
    """A stored table of the different vectors with their ``leaves``, and the number of trees."""
    of_copies = (
        F.first("embedding").alias("embedding"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    with scratch_lease() as release_unrouted:
        vectors = store(named.groupBy("node").agg(*of_copies))
    n_vectors = vectors.count()
    trees, depth = forest.shape(n_vectors, _mean_cosine(vectors, n_vectors))

    @arrow_udf("array<long>")
    def leaves_of(embeddings: pa.Array) -> pa.Array:
        leaves = [None] * len(embeddings)
        for rows in batch_by_dimension(embeddings, trees):
            for row, reached in zip(
                rows,
                find_leaves(
                    normalize_vectors(embeddings.take(rows)), trees, depth, forest.spill
                ),
            ):
                leaves[row] = reached
        return pa.array(leaves, pa.list_(pa.int64()))

    routed = store(vectors.withColumn("leaves", leaves_of("embedding")))
    release_unrouted()
    return routed, trees


def _build_leaf_index(
    named: DataFrame, forest: ForestConfig
) -> tuple[DataFrame, DataFrame, int]:
    """The routed vectors with their ``clique`` if any, the ``size`` of each overfull leaf, and the number of trees."""
    with scratch_lease() as release_routed:
        routed, trees = _route_to_leaves(named, forest)
    entries = routed.select("node", explode("leaves").alias("leaf"))
    overfull = store(
        entries.groupBy("leaf")
        .agg(count("*").alias("size"))
        .filter(col("size") > forest.block_size)
    )
    crowded = overfull.filter(col("size") > _CROWDED_BLOCKS * forest.block_size)
    if crowded.isEmpty():
        return (
            routed.selectExpr(
                "*", "binary(NULL) AS clique", "bigint(NULL) AS clique_rows"
            ),
            overfull,
            trees,
        )

    fullest = F.max(struct("size", "leaf"))["leaf"].alias("home")
    homes = skew_safe_join(entries, crowded, ["leaf"]).groupBy("node").agg(fullest)
    with scratch_lease() as release_crowd:
        cliques = find_cliques(
            routed.select("node", "embedding", "copies").join(homes, "node"),
            forest.threshold,
        )
    gathered = store(routed.join(cliques, "node", "left"))
    release_crowd()
    release_routed()
    return gathered, overfull, trees


def _deal_to_cells(
    routed: DataFrame, overfull: DataFrame, forest: ForestConfig, waves: int
) -> Iterator[DataFrame]:
    """Put each vector in its leaves. An overfull leaf is cut into blocks, and each two of them make a cell.

    The blocks of a leaf's largest clique, its core, come last and only meet the others. The leaves come
    in ``waves``, so that only that share of the vectors' copies is ever on disk.
    """
    members = routed.filter(isnotnull("clique")).select(
        explode("leaves").alias("leaf"), "clique"
    )
    in_leaves = members.groupBy("leaf", "clique").count()
    cores = in_leaves.groupBy("leaf").agg(
        F.max(struct("count", "clique")).alias("core")
    )
    core_size = zeroifnull("core.count")
    plans = store(
        overfull.join(cores, "leaf", "left").select(
            "leaf",
            col("core.clique").alias("core"),
            ceil((col("size") - core_size) / forest.block_size).alias("outer"),
            ceil(core_size / forest.block_size).alias("inner"),
        )
    )

    outer = coalesce("outer", lit(1))
    inner = zeroifnull("inner")
    lot = xxhash64("leaf", "node")
    in_core = col("clique") == col("core")
    blocks_met = when(in_core, outer).otherwise(outer + inner)
    for wave in range(waves):
        entries = routed.withColumn(
            "leaf",
            explode(expr(f"filter(leaves, each -> pmod(each, {waves}) = {wave})")),
        )
        dealt = skew_safe_join(entries, plans, ["leaf"], "left").select(
            "node",
            "embedding",
            "copies",
            "clique",
            "leaf",
            F.slice(
                "leaves", 1, array_position("leaves", col("leaf")).cast("int") - 1
            ).alias("earlier"),
            when(in_core, outer + pmod(lot, inner))
            .otherwise(pmod(lot, outer))
            .alias("block"),
            explode(when(blocks_met > 0, sequence(lit(0), blocks_met - 1))).alias(
                "other"
            ),
        )
        yield dealt.withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        ).drop("other")


def find_leaves(
    directions: np.ndarray, trees: int, depth: int, spill: float
) -> list[np.ndarray]:
    """The sorted numbers of the leaves that each unit vector reaches. Every length of vector has its own trees."""
    n_vectors, length = directions.shape
    rows = np.repeat(np.arange(n_vectors), trees)
    nodes = np.tile(mix64(np.arange(trees) + (length << 32)), n_vectors)
    for _ in range(depth):
        visited, plane = np.unique(nodes, return_inverse=True)
        heights = np.einsum(
            "ij,ij->i", directions[rows], _generate_hyperplanes(visited, length)[plane]
        )
        below, above = heights < spill, heights >= -spill
        rows = np.concatenate([rows[below], rows[above]])
        nodes = mix64(np.concatenate([nodes[below] - 1, nodes[above] - 2]))
    leaves = nodes.view(np.int64)
    return np.split(
        leaves[np.lexsort((leaves, rows))], np.cumsum(np.bincount(rows))[:-1]
    )


def _generate_hyperplanes(nodes: np.ndarray, length: int) -> np.ndarray:
    """A Gaussian vector for each node, by the Box-Muller transform of its hashes."""
    bits = mix64(nodes[:, None] + np.arange(length, dtype=np.uint64))
    return np.sqrt(-2 * np.log(((bits >> 32) + 1) / 2**32)) * np.cos(
        2 * np.pi / 2**32 * (bits & 0xFFFFFFFF)
    )


def _compare_leaf_vectors(cell: pa.Table, threshold: float) -> pa.Table:
    """Per vector, the rows ``n`` at the other ends of links that no clique or earlier leaf has, and its group."""
    cell = cell.sort_by("node").combine_chunks()
    directions = normalize_vectors(cell["embedding"])
    copies = to_numpy(cell["copies"])
    low, high = (
        np.flatnonzero(to_numpy(pc.equal(cell["block"], cell[side])))
        for side in ("low", "high")
    )
    close = directions[low] @ directions[high].T >= threshold
    if cell["low"][0] == cell["high"][0]:
        close = np.triu(close, 1)

    rows = close.any(axis=1)
    columns = close.any(axis=0)
    low = low[rows]
    high = high[columns]
    close = close[rows][:, columns]
    close &= ~_shares_leaf(
        cell["earlier"].chunk(0).take(low), cell["earlier"].chunk(0).take(high)
    )
    cliques = to_numpy(
        pc.coalesce(cell["clique"], cell["node"])
        .combine_chunks()
        .dictionary_encode()
        .indices
    )
    at_low, at_high = np.nonzero(close & (cliques[low, None] != cliques[high]))
    one, other = low[at_low], high[at_high]

    counts = np.bincount(one, copies[other], len(cell)) + np.bincount(
        other, copies[one], len(cell)
    )
    roots = cell["node"].take(find_component_roots(one, other, len(cell)))
    return pa.table(
        {"node": cell["node"], "neighbour": roots, "n": counts.astype(np.int64)}
    ).filter(counts > 0)


def _shares_leaf(first: pa.ListArray, second: pa.ListArray) -> np.ndarray:
    """Whether each of the first lists of leaves has one in common with each of the second."""
    shared = np.intersect1d(to_numpy(first.flatten()), to_numpy(second.flatten()))
    visits = []
    for lists in (first, second):
        leaves = to_numpy(lists.flatten())
        owners = to_numpy(pc.list_parent_indices(lists))
        counted = np.isin(leaves, shared)
        visits.append(np.zeros((len(lists), len(shared)), np.float32))
        visits[-1][owners[counted], np.searchsorted(shared, leaves[counted])] = 1
    return visits[0] @ visits[1].T > 0
