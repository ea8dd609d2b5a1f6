"""Test that training shards in lockstep gives the same weights as training each shard independently."""

import tracemalloc

import numpy as np
import pytest

from tests import by_hand
from tests.support import collect_as_pandas
from tillwatch.models import network, neural
from tillwatch.models.network import TrainingConfig, Network
from tillwatch.operators import ranking


@pytest.mark.parametrize("sizes", [(3200, 3190, 3333), (640, 640), (1, 700, 33)])
def test_lockstep_training_matches_independent_training(sizes):
    rng = np.random.default_rng(0)
    config = TrainingConfig(32)
    initial = Network.random([6, 8, 2, 8, 6])
    shards = [rng.normal(size=(size, 6)).astype(np.float32) for size in sizes]
    for shard, (trained, n_steps) in zip(
        shards, config.descend_all(initial, shards, [rng] * len(sizes)), strict=True
    ):
        np.testing.assert_array_equal(
            trained.weights, config.descend(initial, shard, rng)[0].weights
        )
        assert n_steps == -(-len(shard) // 32)


def test_validation_pr_auc_aggregates_scores_before_ranking(spark, monkeypatch):
    df = spark.range(20_000).selectExpr("sin(id) AS a", "int(id % 500 = 0) AS is_fraud")
    ranked_row_counts = []
    original_confusion_along = ranking._confusion_along

    def spy_confusion_along(counts_df, ordering):
        ranked_row_counts.append(counts_df.count())
        return original_confusion_along(counts_df, ordering)

    monkeypatch.setattr(ranking, "_confusion_along", spy_confusion_along)
    (pr_auc,) = neural._validation_pr_aucs(
        [Network([1, 1], np.array([1, 0], np.float32))], df, ["a"]
    )
    pdf = collect_as_pandas(df)
    assert (
        pr_auc == pytest.approx(by_hand.average_precision(pdf.is_fraud, pdf.a))
        and max(ranked_row_counts) < 2000
    )


def test_lockstep_training_does_not_copy_full_shards():
    shards = list(
        np.random.default_rng(0).normal(size=(16, 32 * 512, 6)).astype(np.float32)
    )
    tracemalloc.start()
    TrainingConfig(32).descend_all(
        Network.random([6, 2, 6]), shards, [None] * len(shards)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < sum(shard.nbytes for shard in shards) / 2


def test_shards_in_same_task_preserve_row_order(spark):
    examples_df = spark.range(200_000).selectExpr(
        "xxhash64(id) AS _id", "true AS _is_first", "float(id) AS _0"
    )
    pdf = collect_as_pandas(
        examples_df.selectExpr("*", "pmod(hash(_id), 31) AS shard"), "_id"
    )
    expected = {
        group["_id"].iloc[0]: group["_0"].to_numpy().tobytes()
        for _, group in pdf.groupby("shard")
    }
    assert {
        shard.first_id: shard.examples
        for shard in network._pack_shards(examples_df, 31, 32).collect()
    } == expected
