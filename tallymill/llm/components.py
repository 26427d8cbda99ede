"""Connected-component labelling for edge lists."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallymill.llm.arrays import to_numpy
from tallymill.llm.tables import store
from tallymill.operators.graph import connected_components

# Maximum number of edges that one task processes in memory, about 100 MB.
EDGES_PER_TASK = 500_000


def label_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a representative node of its connected ``component``.

    ``links`` is a materialised edge list with ``node`` and ``neighbour`` columns. The edges are hashed into
    partitions of bounded size, and each partition is reduced to one star graph per local component. If there
    are multiple partitions, their star graphs are then merged with joins.
    """
    n_partitions = max(1, -(-links.count() // links_per_task))
    partition = pmod(xxhash64("node", "neighbour"), lit(n_partitions))
    edges = links.select("node", "neighbour")
    stars = store(
        edges.withColumn("share", partition)
        .groupBy("share")
        .applyInArrow(_reduce_to_stars, edges.schema)
    )
    return (
        stars.toDF("node", "component")
        if n_partitions == 1
        else connected_components(stars)
    )


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's component, given zero-based edge endpoints ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _reduce_to_stars(links: pa.Table) -> pa.Table:
    nodes = (
        pa.chunked_array(links["node"].chunks + links["neighbour"].chunks)
        .unique()
        .sort()
    )
    src, dst = (
        to_numpy(pc.index_in(links[endpoint], nodes))
        for endpoint in ("node", "neighbour")
    )
    return pa.table(
        {
            "node": nodes,
            "neighbour": nodes.take(find_component_roots(src, dst, len(nodes))),
        }
    )
