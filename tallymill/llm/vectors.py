"""Vector normalisation and clique detection in dense clusters of near-duplicate vectors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    collect_list,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tallymill.llm.arrays import to_numpy
from tallymill.llm.tables import store
from tallymill.operators.merging import union_all
from tallymill.operators.skew import skew_safe_join

# Maximum number of elements a task holds in one matrix.
_MATRIX_CELLS = 2**19

# Prevents rounding errors from admitting a vector that lies exactly on a clique's boundary.
_MARGIN = 1e-9

# The clique search continues while each iteration assigns at least this fraction of the remaining vectors.
_WORTHWHILE_SHARE = 0.125


def normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise vectors in double precision. They are scaled first so that squaring cannot overflow or underflow."""
    values = (
        to_numpy(pc.list_flatten(embeddings))
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def batch_by_dimension(embeddings: pa.Array, repeats: int = 1) -> Iterator[np.ndarray]:
    """Yield row indices in size-bounded batches of equal dimension, allowing for ``repeats`` copies of each row."""
    dims = to_numpy(pc.list_value_length(embeddings))
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        batch_size = max(1, _MATRIX_CELLS // (dim * repeats))
        yield from np.split(rows, range(batch_size, len(rows), batch_size))


def find_cliques(vectors: DataFrame, threshold: float) -> DataFrame:
    """Find cliques of similar vectors. Return each member ``node``, its representative ``clique`` and ``clique_rows``.

    ``vectors`` has columns ``node``, ``embedding``, ``copies`` and ``home``, a bucket that close vectors usually share.
    By the triangle inequality, two vectors within half the threshold angle of a centroid meet the threshold, so no
    pairwise comparison is needed. Each iteration uses one centroid per bucket: the mean of a random pivot's neighbours.
    """
    assigned, vectors = [], store(vectors)
    while True:
        iteration = lit(len(assigned))
        pivots = vectors.groupBy("home").agg(
            min_by("embedding", xxhash64(iteration, "node")).alias("centre")
        )
        neighbors = _filter_near_centroids(
            vectors,
            _compute_centroids(_filter_near_centroids(vectors, pivots, threshold)),
            math.sqrt((1 + threshold) / 2) + _MARGIN,
        )
        assigned.append(
            store(neighbors.select("node", "copies", "home", iteration.alias("turn")))
        )
        n_assigned = assigned[-1].count()
        n_vectors = vectors.count()
        if not _WORTHWHILE_SHARE * n_vectors <= n_assigned < n_vectors:
            break
        vectors = store(vectors.join(assigned[-1], "node", "left_anti"))

    members = union_all(assigned)
    cliques = members.groupBy("home", "turn").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("clique_rows")
    )
    return skew_safe_join(members, cliques, ["home", "turn"]).select(
        "node", "clique", "clique_rows"
    )


def _filter_near_centroids(
    vectors: DataFrame, centroids: DataFrame, min_cosine: float
) -> DataFrame:
    """Keep vectors near their bucket's centroid. Centroids are materialised so that task retries are deterministic."""

    @arrow_udf("boolean")
    def is_close(embeddings: pa.Array, targets: pa.Array) -> pa.Array:
        cosines = np.zeros(len(embeddings))
        for rows in batch_by_dimension(embeddings):
            cosines[rows] = np.einsum(
                "ij,ij->i",
                normalize_vectors(embeddings.take(rows)),
                normalize_vectors(targets.take(rows)),
            )
        return pa.array(cosines >= min_cosine)

    return skew_safe_join(vectors, store(centroids), ["home"]).filter(
        is_close("embedding", "centre")
    )


def _compute_centroids(vectors: DataFrame) -> DataFrame:
    dim_means = (
        vectors.select("home", posexplode("embedding"))
        .groupBy("home", "pos")
        .agg(avg("col").alias("mean"))
    )
    return dim_means.groupBy("home").agg(
        sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre")
    )
