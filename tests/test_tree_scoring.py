"""Tests that lookup-table scoring gives exactly the same log-odds as evaluating every split."""

import numpy as np
import pytest

from tillwatch.models import trees


def random_tree(rng, n_leaves):
    leaves, internal_nodes = [1], set()
    while len(leaves) < n_leaves:
        internal_nodes.add(node := leaves.pop(rng.integers(len(leaves))))
        leaves += [2 * node, 2 * node + 1]
    nodes = sorted([*internal_nodes, *leaves])
    splits = {
        node: (
            rng.integers(3),
            rng.choice([*range(9), np.inf]),
            nodes.index(2 * node),
            0,
            0,
        )
        for node in internal_nodes
    }
    node_records = [
        (node, *splits.get(node, (0, np.nan, n, 0, rng.normal())))
        for n, node in enumerate(nodes)
    ]
    return np.array(node_records, trees.NODE)


@pytest.mark.parametrize("most_leaves", [1, 2, 16, 17, 64, 65])
def test_trees_with_up_to_64_leaves_are_scored_without_traversal(
    monkeypatch, most_leaves
):
    rng = np.random.default_rng(most_leaves)
    original_reached = trees.reached
    traversals = []
    forest = [
        random_tree(rng, n_leaves)
        for n_leaves in (most_leaves, 1, most_leaves // 2) * 4
    ]
    columns = rng.choice([*np.arange(-1, 10, 0.5), np.nan, np.inf, -np.inf], (3, 1025))
    expected = trees.add_tree_predictions(np.zeros(1025), forest, columns)
    monkeypatch.setattr(trees, "TREES_PER_TABLE", 9)
    monkeypatch.setattr(
        trees, "reached", lambda *args: traversals.append(1) or original_reached(*args)
    )
    np.testing.assert_array_equal(trees.Scorer(forest).log_odds(columns), expected)
    assert sum(traversals) == (0 if 1 < most_leaves <= 64 else len(forest))
