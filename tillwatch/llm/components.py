"""Connected components by randomised contraction.

Each node is merged into its lowest-hash neighbour, which contracts a roughly constant fraction of the nodes
per level, even on a path graph. Contraction repeats until the remaining graph fits in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillwatch.operators.joins import lookup_join
from tillwatch.sources.workspace import materialise

# Graphs with at most this many edges (16 MB) are solved in a single task.
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Label each `node` in the edge list with its `component`, the lowest node id reachable from it.

    `links` is a materialised edge list with integer columns `a` and `b`. High-degree nodes do not cause skew:
    their neighbours are partially aggregated before each shuffle, and their keys are salted in each join.
    """
    if links.count() <= links_per_task:
        return materialise(
            links.coalesce(1).mapInArrow(
                _label_components, "node bigint, component bigint"
            )
        )
    adjacency = [
        struct(col(src).alias("node"), col(dst).alias("near"))
        for src in "ab"
        for dst in "ab"
    ]
    min_hash_neighbour = min_by("near", xxhash64("near", lit(level))).alias("leader")
    leaders = materialise(
        links.select(inline(array(*adjacency))).groupBy("node").agg(min_hash_neighbour)
    )
    cluster_ids = leaders.groupBy("leader").agg(F.min("node").alias("cluster"))
    clusters = materialise(
        lookup_join(leaders, cluster_ids, ["leader"], "node", "inner").select(
            "node", "cluster"
        )
    )

    contracted = links
    for endpoint, other_endpoint in ("ab", "ba"):
        endpoint_clusters = clusters.toDF(endpoint, f"cluster_{endpoint}")
        contracted = lookup_join(
            contracted,
            endpoint_clusters,
            [endpoint],
            other_endpoint,
            "inner",
            like=links,
        )
    cluster_edges = contracted.select(
        least("cluster_a", "cluster_b"), greatest("cluster_a", "cluster_b")
    ).toDF("a", "b")
    cluster_components = connected_components(
        materialise(cluster_edges.filter("a < b").distinct()), links_per_task, level + 1
    )
    joined = lookup_join(
        clusters,
        cluster_components.toDF("cluster", "component"),
        ["cluster"],
        "node",
        "left",
    )
    return materialise(
        joined.select("node", coalesce("component", "cluster").alias("component"))
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components using vectorised union-find with path compression, keeping the lowest node as each root."""
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoint_indices])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
