"""Tests that random splits, folds and resampling are correct regardless of input partitioning."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import assert_same_rows, at, collect_as_pandas, create_table_df
from tillwatch.operators import neighbours, order_statistics, splits
from tillwatch.operators.balancing import Balancer
from tillwatch.operators.synthetic import generate_synthetic_frauds
from tillwatch.plans import datasets
from tillwatch.sources.records import create_small_df
from tillwatch.sources.transactions import read_ledger


@pytest.fixture(scope="module")
def txns(spark, awkward_dir):
    return read_ledger(spark, awkward_dir)


def get_fold_assignments(df, n_folds, seed=42):
    return dict(
        splits.shuffle_within_class(df, seed)
        .select("txn_id", splits.round_robin_fold(n_folds))
        .collect()
    )


def test_finds_split_boundary_among_tied_timestamps(txns, monkeypatch):
    monkeypatch.setattr(order_statistics, "MAX_LISTED_VALUES", 1)
    sorted_pdf = collect_as_pandas(splits.filter_labelled(txns), "ts", "txn_id")
    count = int(np.flatnonzero(sorted_pdf.ts == sorted_pdf.ts.mode()[0])[50])
    _, (is_earliest,) = splits.earliest_row_predicates(txns, lambda _: [count])
    assert set(
        collect_as_pandas(splits.filter_labelled(txns).where(is_earliest)).txn_id
    ) == set(sorted_pdf.txn_id[:count])


def test_temporal_split_can_keep_tied_timestamps_together(spark):
    df = create_table_df(
        spark,
        "txns",
        [(i, 1, at(hours=min(i, 6)), 1.0, i % 2, at()) for i in range(10)],
    )
    by_row, by_timestamp = (
        splits.TemporalSplit.of(df, split_ties=split_ties)
        for split_ties in (True, False)
    )
    assert (by_row.n_train, by_timestamp.n_train, by_timestamp.n_test) == (8, 6, 4)
    assert sorted(collect_as_pandas(by_timestamp.test(df)).txn_id) == [6, 7, 8, 9]


def test_inner_walk_forward_matches_walk_forward_on_outer_training_set(txns):
    inner_df = (
        splits.inner_walk_forward(txns, 5, 3)
        .rows.where("fold DIV 3 = 2")
        .withColumn("fold", expr("fold % 3"))
    )
    outer_train_df = (
        splits.walk_forward(txns, 5).train.where("fold = 2").select(txns.columns)
    )
    assert_same_rows(inner_df, splits.walk_forward(outer_train_df, 3).rows)


@pytest.mark.parametrize("size", [0, 5])
def test_walk_forward_returns_no_folds_for_too_few_rows(spark, size):
    small_df = create_table_df(
        spark, "txns", [(i, 1, at(hours=i), 1.0, i % 2, at()) for i in range(size)]
    )
    assert splits.walk_forward(small_df).rows.isEmpty()


def test_random_split_depends_only_on_id_and_seed(spark, awkward_dir, txns):
    full_pdf = collect_as_pandas(datasets.random_split(spark, awkward_dir)).set_index(
        "txn_id"
    )
    for _, class_pdf in full_pdf.groupby("is_fraud"):
        assert (
            abs((class_pdf.split == "test").sum() - 0.2 * len(class_pdf))
            <= 2 * len(class_pdf) ** 0.5
        )
    subset_pdf = collect_as_pandas(
        splits.hashed_split(txns.where("card_id = 7").repartition(3))
    ).set_index("txn_id")
    assert subset_pdf.split.equals(full_pdf.split[subset_pdf.index])
    assert (
        not collect_as_pandas(splits.hashed_split(txns, seed=1))
        .set_index("txn_id")
        .split[full_pdf.index]
        .equals(full_pdf.split)
    )


def test_stratified_folds_are_evenly_sized_deterministic_and_seeded(
    spark, awkward_dir, txns
):
    folds_pdf = collect_as_pandas(datasets.stratified_folds(spark, awkward_dir))
    sizes = folds_pdf.value_counts(["is_fraud", "fold"]).unstack()
    assert sizes.shape == (2, 5) and np.ptp(sizes.to_numpy(), axis=1).max() <= 1
    assert get_fold_assignments(txns.repartition(5), 5) == dict(
        zip(folds_pdf.txn_id, folds_pdf.fold, strict=True)
    )
    assert get_fold_assignments(txns, 5, seed=1) != get_fold_assignments(txns, 5)


def test_inner_stratified_matches_stratified_folds_of_outer_training_set(txns):
    shuffled_df = splits.shuffle_within_class(txns)
    inner_df = (
        splits.inner_stratified(shuffled_df, 5, 3)
        .valid.where("fold DIV 3 = 2")
        .selectExpr("txn_id", "fold % 3")
    )
    outer_train_df = (
        splits.stratified(shuffled_df, 5).train.where("fold = 2").select(txns.columns)
    )
    assert dict(inner_df.collect()) == get_fold_assignments(outer_train_df, 3)


def test_oversampling_balances_each_training_fold_exactly(spark, awkward_dir):
    pdf = collect_as_pandas(datasets.oversample_train_folds(spark, awkward_dir))
    is_oversampled = (pdf.fold_role == "train") & (pdf.is_fraud == 1)
    assert (pdf.copies[~is_oversampled] == 1).all()
    for _, fold_pdf in pdf[pdf.fold_role == "train"].groupby("fold"):
        copies = fold_pdf.copies[fold_pdf.is_fraud == 1]
        assert (
            copies.sum() == (fold_pdf.is_fraud == 0).sum()
            and copies.max() - copies.min() <= 1
        )


def test_undersampling_drops_only_majority_class_training_rows(spark, awkward_dir):
    pdf = collect_as_pandas(datasets.undersample_train_folds(spark, awkward_dir))
    assert pdf.kept[(pdf.fold_role == "valid") | (pdf.is_fraud == 1)].all()
    for _, fold_pdf in pdf[pdf.fold_role == "train"].groupby("fold"):
        n_frauds = fold_pdf.is_fraud.sum()
        assert (
            abs(fold_pdf.kept[fold_pdf.is_fraud == 0].sum() - n_frauds)
            <= 5 * n_frauds**0.5 + 1
        )


@pytest.mark.parametrize(
    ("labels", "copies"),
    [("000", [1, 1, 1]), ("0101", [1, 1, 1, 1]), ("1101", [1, 1, 3, 1])],
)
def test_resampling_handles_single_class_balanced_and_fraud_majority_inputs(
    spark, labels, copies
):
    df = create_table_df(
        spark,
        "txns",
        [(i, 1, at(), 1.0, int(label), at()) for i, label in enumerate(labels)],
    )
    balancer = Balancer.of(splits.Folds.single(df, lit(True)))
    result = collect_as_pandas(
        balancer.folds.rows.withColumns(
            {"copies": balancer.copies(), "kept": balancer.kept()}
        ),
        "txn_id",
    )
    assert list(result.copies) == copies
    assert result.kept[result.copies == max(copies)].all()


@pytest.mark.parametrize("leaf_points", [4, 128])
def test_nearest_neighbours_are_exact_with_duplicates_and_outliers(
    spark, monkeypatch, leaf_points
):
    monkeypatch.setattr(neighbours, "LEAF_POINTS", leaf_points)
    rng = np.random.default_rng(3)
    vectors = np.column_stack(
        [rng.standard_cauchy(1500), rng.integers(0, 4, 1500), rng.normal(size=1500)]
    )
    vectors[:500], vectors[500:503] = vectors[0], vectors[500]
    points_df = create_small_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    results = neighbours.nearest_points(points_df, 6).collect()
    assert len(results) == len(np.unique(vectors, axis=0))
    for vector, nearest in results:
        distances = ((vectors - vector) ** 2).sum(axis=1)
        ids = [neighbour.neighbour_id for neighbour in nearest]
        assert len(set(ids)) == 6
        np.testing.assert_allclose(distances[ids], np.sort(distances)[:6])


def test_synthetic_frauds_interpolate_between_neighbouring_training_frauds(
    spark, awkward_dir
):
    train_pdf = (
        collect_as_pandas(datasets.standardised_features(spark, awkward_dir))
        .query("split == 'train'")
        .set_index("txn_id")
    )
    frauds_pdf = train_pdf[train_pdf.is_fraud == 1].filter(like="z_")
    synthetic_pdf = collect_as_pandas(
        datasets.synthetic_minority_rows(spark, awkward_dir), "sample_no"
    )
    assert list(synthetic_pdf.sample_no) == list(
        range(len(train_pdf) - 2 * len(frauds_pdf))
    )
    assert (synthetic_pdf.base_txn_id != synthetic_pdf.neighbour_txn_id).all()
    assert (
        synthetic_pdf.base_txn_id.nunique() > 0.95 * len(frauds_pdf)
        and abs(synthetic_pdf.gap.mean() - 0.5) < 0.05
    )

    base = frauds_pdf.loc[synthetic_pdf.base_txn_id].to_numpy()
    neighbour = frauds_pdf.loc[synthetic_pdf.neighbour_txn_id].to_numpy()
    interpolated = base + synthetic_pdf.gap.to_numpy()[:, None] * (neighbour - base)
    np.testing.assert_allclose(
        np.stack(synthetic_pdf.features), interpolated, atol=1e-9
    )
    fifth_nearest = np.sort(((base[:, None] - frauds_pdf.to_numpy()) ** 2).sum(axis=2))[
        :, 5
    ]
    assert (((base - neighbour) ** 2).sum(axis=1) <= fifth_nearest + 1e-9).all()


@pytest.mark.parametrize(("n_frauds", "n_made"), [(1, 0), (2, 6), (6, 0)])
def test_synthetic_frauds_require_two_real_frauds_and_class_imbalance(
    spark, n_frauds, n_made
):
    train_df = spark.range(10).selectExpr(
        "id AS txn_id", f"int(id < {n_frauds}) AS is_fraud", "double(id) AS x"
    )
    assert (
        generate_synthetic_frauds(train_df, ["x"])
        .where("features[0] BETWEEN 0 AND 1")
        .count()
        == n_made
    )
