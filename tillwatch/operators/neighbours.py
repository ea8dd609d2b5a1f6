"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

A k-d tree built from a sample partitions the space into cells with similar point counts, one per task.
Each point first searches its own cell. That gives an upper bound on its neighbour distance, so it then
searches only the other cells within that radius. Each cell repeats the process locally with a finer tree.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    row_number,
    sort_array,
    struct,
    when,
)

from tillwatch.functions.chance import uniform
from tillwatch.sources.workspace import materialise

CELL_POINTS = 2**16
LEAF_POINTS = 128
MIN_CELLS, MAX_CELLS = 16, 2**15
SAMPLES_PER_CELL = 32

_QUERY_BATCH_SIZE = 2048
_MATCH_SCHEMA = "vector array<double>, distance double, neighbour_id bigint, neighbour array<double>"


@dataclass(frozen=True)
class KdTree:
    """A complete k-d tree in heap order: node i routes points below its split value to 2i, and the rest to 2i + 1."""

    depth: int
    axes: np.ndarray
    splits: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, n_leaves: int) -> Self:
        """Build a tree by repeatedly splitting near the median of the axis with the widest interquartile range."""
        depth = max(n_leaves, 1).bit_length() - 1
        axes = np.zeros(2**depth, int)
        splits = np.full(2**depth, np.inf)
        pending = {1: points}
        for node in range(1, 2**depth):
            node_points = pending.pop(node)
            if len(node_points) > 1:
                ordered = np.sort(node_points, axis=0)
                q1_index = len(node_points) // 4
                axes[node] = np.lexsort(
                    (
                        ordered[-1] - ordered[0],
                        ordered[-1 - q1_index] - ordered[q1_index],
                    )
                )[-1]
                values, first_indices = np.unique(
                    ordered[:, axes[node]], return_index=True
                )
                splits[node] = values[
                    np.argmin(np.abs(first_indices - len(node_points) / 2))
                ]
            is_right = node_points[:, axes[node]] >= splits[node]
            pending[2 * node], pending[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(depth, axes, splits)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf that contains each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.splits[nodes])
        return nodes

    def others_within(
        self, points: np.ndarray, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and leaf IDs pairing each point with other leaves at a squared distance < `sq_radius`."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        sq_offsets = np.zeros_like(points)
        for _ in range(self.depth):
            offsets = points[rows, self.axes[nodes]] - self.splits[nodes]
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(rows)), self.axes[nodes]] = offsets**2
            near_nodes = 2 * nodes + (offsets >= 0)
            crosses_split = far_sq_offsets.sum(axis=1) < sq_radius[rows]
            rows = np.append(rows, rows[crosses_split])
            nodes = np.append(near_nodes, near_nodes[crosses_split] ^ 1)
            sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[crosses_split]])
        return rows[len(points) :], nodes[len(points) :]


def nearest_points(points: DataFrame, k: int) -> DataFrame:
    """For each distinct `vector`, return the array `nearest` of its k nearest points, including exact matches.

    `points` must have a unique `id` and a `vector`. Each element of `nearest` contains the squared `distance`,
    `neighbour_id` and `neighbour`. At most k copies of a vector can appear in a result, so further duplicates
    are dropped before the search.
    """
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    capped_df = materialise(
        points.withColumn("_copy", duplicate_rank).where(col("_copy") <= k)
    )
    tree = _build_cell_tree(capped_df)

    @pandas_udf("long")
    def find_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.home(np.stack(vectors)))

    def fan_out_queries(batches):
        for queries in batches:
            rows, cells = tree.others_within(
                np.stack(queries["vector"]), queries["reach"].to_numpy()
            )
            yield queries.iloc[rows].assign(cell=cells)

    def search(queries: DataFrame) -> DataFrame:
        candidates = capped_df.select(
            find_cell("vector").alias("_cell"), "id", col("vector").alias("point")
        )
        cogrouped = queries.groupBy("cell").cogroup(candidates.groupBy("_cell"))
        return cogrouped.applyInPandas(
            lambda left, right: _search_cell(left, right, k), _MATCH_SCHEMA
        )

    inf = lit(float("inf"))
    unique_df = capped_df.where(col("_copy") == 1)
    local_df = materialise(
        search(
            unique_df.select(
                "vector", inf.alias("reach"), find_cell("vector").alias("cell")
            )
        )
    )
    sq_radius = when(count("*") == k, F.max("distance")).otherwise(inf)
    radii_df = local_df.groupBy("vector").agg(sq_radius.alias("reach"))
    cross_cell_df = search(
        radii_df.mapInPandas(
            fan_out_queries, "vector array<double>, reach double, cell bigint"
        )
    )

    sorted_matches = sort_array(
        collect_list(struct("distance", "neighbour_id", "neighbour"))
    )
    return (
        local_df.union(cross_cell_df)
        .groupBy("vector")
        .agg(F.slice(sorted_matches, 1, k).alias("nearest"))
    )


def _build_cell_tree(points: DataFrame) -> KdTree:
    n_points = points.count()
    n_cells = min(
        max(n_points // CELL_POINTS, MIN_CELLS), n_points // SAMPLES_PER_CELL, MAX_CELLS
    )
    sample_df = points.where(
        uniform("cells", 0, "id") * n_points < n_cells * SAMPLES_PER_CELL
    )
    sample = sample_df.select("vector").toArrow()["vector"].to_pylist()
    return KdTree.grow(np.array(sample), n_cells if sample else 1)


def _search_cell(
    query_pdf: pd.DataFrame, cell_pdf: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return up to k nearest points in one cell for each query, within its squared search radius (`reach`)."""
    if query_pdf.empty or cell_pdf.empty:
        return pd.DataFrame()
    cell_pdf = cell_pdf.sort_values("id")
    queries = np.stack(query_pdf["vector"])
    points = np.stack(cell_pdf["point"])
    sq_radius = query_pdf["reach"].to_numpy()
    tree = KdTree.grow(points, len(points) // LEAF_POINTS)
    indices_by_leaf = cell_pdf.groupby(tree.home(points)).indices
    distances = np.full((len(queries), k), np.inf)
    matches = np.zeros((len(queries), k), int)

    def update_top_k(rows: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, positions in pd.Series(rows).groupby(leaves).indices.items():
            candidates = indices_by_leaf.get(leaf, np.empty(0, int))
            for batch in np.array_split(
                rows[positions], len(positions) // _QUERY_BATCH_SIZE + 1
            ):
                new_dists = ((queries[batch, None] - points[candidates]) ** 2).sum(
                    axis=2
                )
                all_dists = np.hstack([distances[batch], new_dists])
                all_idx = np.hstack(
                    [matches[batch], np.broadcast_to(candidates, new_dists.shape)]
                )
                top_k = np.argpartition(all_dists, k - 1, axis=1)[:, :k]
                distances[batch], matches[batch] = (
                    np.take_along_axis(a, top_k, axis=1) for a in (all_dists, all_idx)
                )

    update_top_k(np.arange(len(queries)), tree.home(queries))
    update_top_k(
        *tree.others_within(queries, np.minimum(sq_radius, distances.max(axis=1)))
    )

    rows, slots = np.nonzero(distances < sq_radius[:, None])
    neighbours = cell_pdf.iloc[matches[rows, slots]]
    return pd.DataFrame(
        {
            "vector": query_pdf["vector"].to_numpy()[rows],
            "distance": distances[rows, slots],
            "neighbour_id": neighbours["id"].to_numpy(),
            "neighbour": neighbours["point"].to_numpy(),
        }
    )
