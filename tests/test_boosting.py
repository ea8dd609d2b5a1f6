"""Test that boosting hyperparameters apply at any data size, trees are independent of sharding, and SHAP values are exact."""

from dataclasses import replace
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.support import at, write_table
from tillwatch.models import tree_growth
from tillwatch.models.boosting import BoostedTrees
from tillwatch.models.learning import Fit, PreparedFolds
from tillwatch.models.trees import NODE, ShapExplainer, base_value, reached
from tillwatch.plans.explanation import boosted_tree_nodes
from tillwatch.sources.workspace import materialise

INPUT_COLUMNS = ("a", "b", "c", "flat")


def problem(spark, n_rows):
    """Build a synthetic dataset with about one fraud in six rows, labelled by a rule with a feature interaction."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(n_rows, 3)), columns=INPUT_COLUMNS[:3]).assign(
        flat=1.0, txn_id=range(n_rows)
    )
    pdf["is_fraud"] = (
        rng.logistic(size=n_rows) < 2 * pdf.a * np.sign(pdf.b + 1) + pdf.c - 3
    ).astype("int32")
    return PreparedFolds.holdout(
        materialise(spark.createDataFrame(pdf)), lit(True), INPUT_COLUMNS
    )


@pytest.fixture(scope="module")
def data(spark):
    return problem(spark, 2000)


def grow(data, *learners):
    return BoostedTrees.grow_all(data, [Fit(0, learner) for learner in learners])


@pytest.mark.parametrize(
    "n_rows", [1000, 12_000], ids=["under 1,000 frauds", "over 1,000 frauds"]
)
def test_early_stopping_selects_tree_count_by_validation_loss(spark, n_rows):
    data = problem(spark, n_rows)
    patience_values = (10, 3)
    assert (data.balancer.counts[0].fraud > 1000) == (n_rows > 1000)
    for patience, model in zip(
        patience_values,
        grow(data, *(BoostedTrees(patience=n) for n in patience_values)),
        strict=True,
    ):
        assert len(model.trees) == len(model.losses) == model.n_kept + patience
        assert (
            model.n_kept > 10
            and model.losses[model.n_kept - 1] == min(model.losses) < 0.55
        )


def test_each_hyperparameter_takes_effect(data):
    slow, deep = BoostedTrees(learning_rate=0.001, max_rounds=100), BoostedTrees(
        max_depth=8, max_rounds=1
    )
    variants = (
        replace(slow, learning_rate=0.01),
        replace(deep, max_leaves=7),
        replace(deep, l2_penalty=100.0),
    )
    slow, deep, faster, capped, regularised = grow(data, slow, deep, *variants)
    assert (
        slow.n_kept == faster.n_kept == 100
        and faster.losses[-1] < slow.losses[-1] - 0.1
    )
    leaves, capped_leaves, regularised_leaves = (
        model.trees[0][np.isnan(model.trees[0]["split"])]
        for model in (deep, capped, regularised)
    )
    assert (
        len(capped_leaves) == 7 < len(leaves)
        and 32 <= leaves["node"].max() < 512
        and leaves["n_rows"].min() >= 20
    )
    assert (
        np.abs(regularised_leaves["value"]).max() < 0.8 * np.abs(leaves["value"]).max()
    )


def test_sharded_training_matches_single_shard(data, monkeypatch):
    learners = (
        BoostedTrees(max_rounds=5),
        BoostedTrees(max_depth=6, max_leaves=9, max_rounds=2, balance="under"),
    )
    unsharded_models = grow(data, *learners)
    for name, value in {
        "SHARD_CELLS": (100, 400),
        "PASSES_PER_UPDATE": 5,
        "PASSES_PER_CHECKPOINT": 10,
    }.items():
        monkeypatch.setattr(tree_growth, name, value)
    for sharded, expected in zip(grow(data, *learners), unsharded_models, strict=True):
        assert sharded.losses == expected.losses
        assert [tree.tobytes() for tree in sharded.trees] == [
            tree.tobytes() for tree in expected.trees
        ]


def test_more_shards_than_cores_share_tasks_and_produce_same_trees(
    spark, data, monkeypatch
):
    learners = [
        BoostedTrees(max_rounds=2, balance=balance)
        for balance in ("weights", "over", "under")
    ]
    unsharded_models = grow(data, *learners)
    task_counts = []
    original_grow_together = tree_growth._grow_together
    n_cores = spark.sparkContext.defaultParallelism

    def spy_grow_together(cells_df, specs):
        task_counts.append(cells_df.rdd.getNumPartitions())
        return original_grow_together(cells_df, specs)

    monkeypatch.setattr(tree_growth, "_grow_together", spy_grow_together)
    monkeypatch.setattr(tree_growth, "SHARD_CELLS", (1, 1000 // n_cores))
    for sharded, expected in zip(grow(data, *learners), unsharded_models, strict=True):
        assert sharded.losses == expected.losses
        assert [tree.tobytes() for tree in sharded.trees] == [
            tree.tobytes() for tree in expected.trees
        ]
    assert task_counts == [n_cores]


@pytest.mark.parametrize("value_type", [np.uint8, float])
@pytest.mark.parametrize("depth", [0, 3, 9])
def test_leaf_assignment_matches_recursive_traversal(depth, value_type):
    rng = np.random.default_rng(depth)
    first_leaf = 2**depth
    internal_nodes = [
        (node, rng.integers(3), rng.integers(255), 2 * node - 1, 0, 0.0)
        for node in range(1, first_leaf)
    ]
    tree = np.array(
        internal_nodes
        + [
            (node, 0, np.nan, node - 1, 0, 0.0)
            for node in range(first_leaf, 2 * first_leaf)
        ],
        NODE,
    )
    columns = rng.integers(255, size=(3, 500)).astype(value_type)

    def find_leaf(row, index=0):
        _, feature, split, left, _, _ = tree[index]
        return index if left == index else find_leaf(row, left + (row[feature] > split))

    assert reached(tree, columns).tolist() == [find_leaf(row) for row in columns.T]


@pytest.mark.parametrize(
    ("n_rows", "fraud", "message"),
    [(10, 0, "too few to hold"), (25, 19, "fit rows lack")],
)
def test_boosted_tree_nodes_requires_both_classes_and_validation_rows(
    spark, tmp_path, n_rows, fraud, message
):
    write_table(
        tmp_path,
        "txns",
        [(n, n, at(hours=n), 1.0, int(n == fraud), at(hours=n)) for n in range(n_rows)],
    )
    with pytest.raises(ValueError, match=message):
        boosted_tree_nodes(spark, str(tmp_path))


def test_contributions_match_brute_force_shapley_values(data):
    (model,) = grow(data, BoostedTrees(max_depth=5, max_rounds=3))

    def tree_expectation(row, known_features, tree, index=0):
        _, feature, split, left, n_rows, value = tree[index]
        if np.isnan(split):
            return value
        if feature in known_features:
            return tree_expectation(
                row, known_features, tree, left + (row[feature] > split)
            )
        return sum(
            tree["n_rows"][child]
            / n_rows
            * tree_expectation(row, known_features, tree, child)
            for child in (left, left + 1)
        )

    def ensemble_expectation(row, known_features):
        return sum(tree_expectation(row, known_features, tree) for tree in model.trees)

    rows = np.random.default_rng(0).normal(size=(5, 4))
    feature_orders = list(permutations(range(4)))
    rows[0, model.trees[0]["feature"][0]] = model.trees[0]["split"][0]
    expected = np.zeros_like(rows)
    for row, shap_values in zip(rows, expected, strict=True):
        for order in feature_orders:
            shap_values[list(order)] += np.diff(
                [ensemble_expectation(row, order[:n]) for n in range(5)]
            ) / len(feature_orders)
    np.testing.assert_allclose(
        ShapExplainer(model.trees).contributions(rows.T).T, expected, atol=1e-12
    )
    assert base_value(model.trees) == pytest.approx(ensemble_expectation(rows[0], ()))
