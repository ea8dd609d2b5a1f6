"""Tests that a histogram pass gives exact sums, uses one scatter-add per feature and does not wait for its input."""

from operator import add

import numpy as np
import pytest

from tillwatch.functions import local_copies
from tillwatch.models import tree_growth
from tillwatch.models.trees import NODE


@pytest.mark.parametrize(
    ("step", "n_additions"),
    [(2.0**-20, 1), (2.0**-34, 2)],
    ids=["spare bits", "none spare"],
)
def test_row_counts_are_packed_with_hessians_when_lossless(
    monkeypatch, step, n_additions
):
    rng = np.random.default_rng(0)
    original_scatter = tree_growth._scatter
    additions = []
    bins = rng.integers(255, size=(2, 9000), dtype=np.uint8)
    n_rows = rng.integers(1, 4, 9000, np.uint8)
    log_odds = rng.normal(size=9000)
    stump = np.array([(1, 0, np.nan, 0, 0, 0.0)], NODE)
    monkeypatch.setattr(
        tree_growth,
        "_scatter",
        lambda *args: additions.extend(args[2:]) or original_scatter(*args),
    )
    blocks = [(0, 0, (True, False, 0.7, bins, n_rows, log_odds))]
    (sums,), _ = tree_growth._compute_histograms(
        blocks, {0: tree_growth._HistogramRequest([], stump, [1], step)}
    )[0]

    weight = n_rows * (0.7 / step)
    prob = (1 + np.tanh(log_odds / 2)) / 2
    terms = (
        np.rint(weight * (1 - prob)) * step,
        np.rint(weight * prob * (1 - prob)) * step,
        n_rows,
    )
    np.testing.assert_array_equal(
        sums,
        [[np.bincount(feature_bins, term) for feature_bins in bins] for term in terms],
    )
    assert len(additions) == n_additions


@pytest.mark.parametrize("fan_in", [2, 64])
def test_tasks_use_local_copies_without_reading_input(spark, monkeypatch, fan_in):
    monkeypatch.setattr(local_copies, "FAN_IN", fan_in)
    with local_copies.local_copies(
        spark.sparkContext.parallelize(range(100), 5)
    ) as cached_rdd:
        cached_rdd.count()
        empty_rdd = spark.sparkContext.parallelize([], 5).setName(cached_rdd.name())
        assert (
            local_copies.aggregate_partitions(None, empty_rdd, sum, add, update=sorted)
            == 4950
        )
