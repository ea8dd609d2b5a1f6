"""Tests that computing SHAP values allocates little memory beyond the output array."""

import tracemalloc

import numpy as np

from tillwatch.models.trees import NODE, ShapExplainer, base_value, add_tree_predictions


def test_shap_explainer_does_not_copy_columns_per_leaf():
    internal_nodes = [
        (node, node.bit_length() - 1, 0.0, 2 * node - 1, 32 >> node.bit_length(), 0.0)
        for node in range(1, 16)
    ]
    trees = [
        np.array(
            internal_nodes
            + [(node, 0, np.nan, node - 1, 1, node / 10) for node in range(16, 32)],
            NODE,
        )
    ]
    explainer = ShapExplainer(trees)
    columns = np.random.default_rng(0).normal(size=(4, 50_000))
    tracemalloc.start()
    contributions = explainer.contributions(columns)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * columns.nbytes
    np.testing.assert_allclose(
        contributions.sum(axis=0) + base_value(trees),
        add_tree_predictions(0, trees, columns),
    )
