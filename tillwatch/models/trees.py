"""Regression trees stored as node arrays, with leaf assignment, scoring and SHAP feature contributions."""

import math
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import batched

import numpy as np

# The root is node 1. Node k routes values <= `split` to node 2k, stored at array index `left`,
# and larger values to node 2k + 1 at `left + 1`. A leaf's split is NaN and its `left` is its own index.
NODE = np.dtype(
    [
        ("node", "i4"),
        ("feature", "i4"),
        ("split", "f8"),
        ("left", "i4"),
        ("n_rows", "i8"),
        ("value", "f8"),
    ]
)

Tree = np.ndarray

# Trees per `Scorer` lookup table and rows per lookup batch. Both are sized to fit in the CPU cache.
TREES_PER_TABLE = 512
LOOKUP_BATCH_SIZE = 128


def reached(
    tree: Tree, columns: np.ndarray, marks: Sequence[int] | None = None
) -> np.ndarray:
    """Return each row's leaf index, or that leaf's entry in `marks`. `columns` has shape (n_features, n_rows).

    A vectorised comparison of the whole column at every split is far cheaper than traversing the tree per row.
    """
    marks = range(len(tree)) if marks is None else marks
    leaves = _route_to_leaves(
        0,
        tree.tolist(),
        columns,
        np.array(marks, np.min_scalar_type(max(marks)))[:, None],
    )
    return leaves if len(tree) > 1 else leaves.repeat(columns.shape[1])


def _route_to_leaves(
    index: int, nodes: list[tuple], columns: np.ndarray, marks: np.ndarray
) -> np.ndarray:
    _, feature, split, left, _, _ = nodes[index]
    if left == index:
        return marks[index]
    left_leaves = _route_to_leaves(left, nodes, columns, marks)
    right_leaves = _route_to_leaves(left + 1, nodes, columns, marks)
    goes_right = columns[feature] > (int(split) if columns.dtype == np.uint8 else split)
    # The unsigned subtraction may wrap around, but the addition wraps back to the correct value.
    return goes_right.view(np.uint8) * (right_leaves - left_leaves) + left_leaves


def add_tree_predictions(
    log_odds: np.ndarray, trees: Sequence[Tree], columns: np.ndarray
) -> np.ndarray:
    """Return `log_odds` with each tree's predictions added in order."""
    return reduce(
        lambda total, tree: total + tree["value"].take(reached(tree, columns)),
        trees,
        log_odds,
    )


class Scorer:
    """Computes the same log-odds as `add_tree_predictions` with one lookup per feature, not one test per split.

    Each tree's leaves form a bitmask. Between adjacent thresholds of a feature, the reachable leaves of every
    tree are fixed, and a row's leaf is the bitwise AND of its features' masks (Lucchese et al., 2015).
    """

    def __init__(self, trees: Sequence[Tree]) -> None:
        self.trees = trees

    @cached_property
    def _tables(self) -> list[tuple]:
        """Lookup tables, built lazily where they are used because they are far larger than the trees."""
        return [
            (trees, _build_leaf_table(trees))
            for trees in batched(self.trees, TREES_PER_TABLE)
        ]

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Sum each row's tree predictions in tree order. `columns` has shape (n_features, n_rows)."""
        total = np.zeros(columns.shape[1])
        filled_columns = np.where(np.isnan(columns), -math.inf, columns)
        for trees, table in self._tables:
            if table is None:
                total = add_tree_predictions(total, trees, columns)
                continue
            feature_tables, leaf_values = table
            lookups = [
                (masks, np.searchsorted(splits, filled_columns[feature]))
                for feature, splits, masks in feature_tables
            ]
            for start in range(0, len(total), LOOKUP_BATCH_SIZE):
                batch = slice(start, start + LOOKUP_BATCH_SIZE)
                leaf_bits = reduce(
                    np.bitwise_and,
                    (masks.take(ranks[batch], axis=0) for masks, ranks in lookups),
                )
                predictions = leaf_values.take(
                    np.bitwise_count(leaf_bits - 1)
                    + np.arange(0, leaf_values.size, leaf_values.shape[1])
                )
                predictions[:, 0] += total[batch]
                total[batch] = predictions.cumsum(axis=1, out=predictions)[:, -1]
        return total


def _build_leaf_table(trees: Sequence[Tree]) -> tuple[list[tuple], np.ndarray] | None:
    """Return each feature's thresholds and reachable-leaf bitmasks per interval, and the leaf values per tree.

    Return None if no tree has a split, or if a tree has too many leaves for a 64-bit mask.
    """
    nodes = np.concatenate(trees)
    n_leaves = (max(map(len, trees)) + 1) // 2
    if not 1 < n_leaves <= 64:
        return None
    internal_nodes = nodes[~np.isnan(nodes["split"])]
    leaf_values = np.zeros((len(trees), n_leaves))
    splits = {
        feature: np.unique(
            internal_nodes["split"][internal_nodes["feature"] == feature]
        )
        for feature in set(internal_nodes["feature"].tolist())
    }
    full_masks = np.array(
        [2 ** ((len(tree) + 1) // 2) - 1 for tree in trees],
        np.min_scalar_type(2**n_leaves - 1),
    )
    masks = {
        feature: full_masks[:, None].repeat(len(thresholds) + 1, axis=1)
        for feature, thresholds in splits.items()
    }
    for tree_index, tree in enumerate(trees):
        leaves = np.flatnonzero(np.isnan(tree["split"]))
        leaf_values[tree_index, : len(leaves)] = tree["value"][leaves]
        subtree_masks = {index: 1 << bit for bit, index in enumerate(leaves.tolist())}
        for index, (_, feature, split, left, _, _) in reversed(
            list(enumerate(tree.tolist()))
        ):
            if left != index:
                subtree_masks[index], n_left = (
                    subtree_masks[left] | subtree_masks[left + 1],
                    splits[feature].searchsorted(split) + 1,
                )
                masks[feature][tree_index, :n_left] &= (
                    full_masks[tree_index] ^ subtree_masks[left + 1]
                )
                masks[feature][tree_index, n_left:] &= (
                    full_masks[tree_index] ^ subtree_masks[left]
                )
    return [
        (feature, thresholds, masks[feature].T.copy())
        for feature, thresholds in splits.items()
    ], leaf_values


def base_value(trees: Sequence[Tree]) -> float:
    """Return the mean log-odds over the training rows."""
    return float(
        sum(
            tree["value"] @ tree["n_rows"] / max(tree["n_rows"][0], 1) for tree in trees
        )
    )


class ShapExplainer:
    """Exact path-dependent SHAP values: an unknown feature follows both branches, weighted by row count.

    A leaf's weight is a product with one factor per feature on its path: 0 or 1 if the feature is known,
    and otherwise the fraction of rows that took that branch. A leaf's contribution therefore depends only on
    which of those few features' conditions a row satisfies, and is precomputed once for all rows.
    """

    def __init__(self, trees: Sequence[Tree]) -> None:
        self.leaves = [
            (
                list(path),
                *np.array(list(path.values()))[:, :2].T,
                value * _shapley_table(path),
            )
            for tree in trees
            for value, path in _leaf_paths(tree, 0, {})
            if path
        ]

    def contributions(self, columns: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each row's log-odds, in the same shape as `columns`."""
        total = np.zeros(columns.shape)
        for features, lows, highs, table in self.leaves:
            pattern = np.zeros(columns.shape[1], np.min_scalar_type(table.shape[1] - 1))
            for feature, low, high in zip(
                features[::-1], lows[::-1], highs[::-1], strict=True
            ):
                pattern += pattern
                pattern += _in_interval(columns[feature], low, high).view(np.uint8)
            indices = pattern.astype(np.intp)
            for feature, values in zip(features, table, strict=True):
                total[feature] += values.take(indices)
        return total


def _in_interval(values: np.ndarray, low: float, high: float) -> np.ndarray:
    if low == -math.inf:
        return values <= high
    return values > low if high == math.inf else (values > low) & (values <= high)


_Path = dict[int, tuple[float, float, float]]


def _leaf_paths(tree: Tree, index: int, path: _Path) -> Iterator[tuple[float, _Path]]:
    """Yield each leaf's value and path, which maps each feature to its interval and the fraction of rows passing."""
    _, feature, split, left, n_rows, value = tree[index].item()
    if left == index:
        yield value, path
        return
    low, high, fraction = path.get(feature, (-math.inf, math.inf, 1.0))
    for child, interval in (
        (left, (low, min(high, split))),
        (left + 1, (max(low, split), high)),
    ):
        yield from _leaf_paths(
            tree,
            child,
            {**path, feature: (*interval, fraction * tree["n_rows"][child] / n_rows)},
        )


def _shapley_table(path: _Path) -> np.ndarray:
    """Return each feature's Shapley value for every bit pattern of satisfied conditions, for a leaf of value 1.

    The mean over all feature permutations equals an integral over the probability that each other feature is
    already known. The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    n_features = len(path)
    fractions = np.array([fraction for *_, fraction in path.values()])[:, None]
    deltas = (
        np.arange(2**n_features) >> np.arange(n_features)[:, None] & 1
    ) - fractions
    points, weights = np.polynomial.legendre.leggauss(n_features)
    factors = fractions[..., None] + deltas[..., None] * (points + 1) / 2
    return deltas * np.array(
        [
            np.delete(factors, i, axis=0).prod(axis=0) @ weights / 2
            for i in range(n_features)
        ]
    )
