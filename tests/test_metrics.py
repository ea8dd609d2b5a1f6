"""Test metrics, thresholds, sketches and recalibration against hand-computed and brute-force values."""

import numpy as np
import pytest

from tests import by_hand
from tests.support import assert_same_rows, at, collect_as_pandas, run_sql, write_table
from tillwatch.operators import ranking
from tillwatch.plans import evaluation, releases
from tillwatch.plans.evaluation_sql import RANKING_METRICS
from tillwatch.plans.inputs import holdout_scores
from tillwatch.plans.inputs_sql import LABELLED_PREDICTIONS
from tillwatch.sources.records import create_small_df


def make_scored_df(spark, labels, scores):
    return create_small_df(
        spark, zip(labels, scores, strict=True), "label int, score double"
    )


def test_metrics_for_perfect_ranking(spark):
    metrics = ranking.ranking_metrics(
        make_scored_df(spark, [0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9])
    ).first()
    assert metrics == pytest.approx((4, 2, 1.0, 1.0, 0.025))


def test_pr_auc_variants_and_roc_auc_on_small_example(spark):
    labels = [0, 1, 1, 0, 1, 0, 0, 0]
    scores = [0.1, 0.45, 0.6, 0.5, 0.9, 0.8, 0.3, 0.2]
    auc_df = ranking.score_curve(make_scored_df(spark, labels, scores)).agg(
        *map(ranking.pr_area, ranking.AREA_METHODS), ranking.roc_auc_aggregate()
    )
    assert auc_df.first() == pytest.approx(
        (34 / 45, 32 / 45, by_hand.interpolated_area(labels, scores), 0.8)
    )


def test_auc_is_null_for_models_without_frauds_or_rows(spark, tmp_path):
    write_table(tmp_path, "holdout_scores", [(1, 0, 0.5, None)])
    assert sorted(evaluation.core_metrics(spark, str(tmp_path)).collect()) == [
        ("score_a", 1, 0, None, None, 0.25),
        ("score_b", 0, 0, None, None, None),
    ]
    assert [
        row.area for row in evaluation.pr_auc_variants(spark, str(tmp_path)).collect()
    ] == [None] * 6
    assert evaluation.confusion_at_threshold(spark, str(tmp_path)).count() == 4


@pytest.mark.parametrize("data", ["awkward_dir", "tiny_dir", "small_dir"])
def test_approximate_auc_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = (
        run_sql(RANKING_METRICS, data_dir)
        .to_pandas()
        .sort_values("model", ignore_index=True)
    )
    estimated = collect_as_pandas(
        evaluation.approx_ranking_metrics(spark, data_dir), "model"
    )
    assert estimated[["n", "n_fraud"]].equals(exact[["n", "n_fraud"]])
    np.testing.assert_allclose(estimated.pr_auc, exact.pr_auc, atol=0.005)
    np.testing.assert_allclose(estimated.roc_auc, exact.roc_auc, atol=0.001)


def test_merged_partial_summaries_match_full_summary(spark, awkward_dir):
    a_df, b_df = (
        holdout_scores(spark, awkward_dir, model) for model in ("score_a", "score_b")
    )
    merged_summary = ranking.summarise_scores(a_df, []).union(
        ranking.summarise_scores(b_df, [])
    )
    full_summary = ranking.summarise_scores(a_df.union(b_df), [])
    assert_same_rows(
        ranking.summary_metrics(merged_summary, []),
        ranking.summary_metrics(full_summary, []),
    )


def test_platt_fit_matches_local_fit_per_model(spark, awkward_dir):
    fitted = collect_as_pandas(
        releases.platt_recalibration(spark, awkward_dir)
    ).set_index("model_name")
    for name, group in (
        run_sql(LABELLED_PREDICTIONS, awkward_dir).to_pandas().groupby("model_name")
    ):
        n_fraud, scores = group.label.sum(), group[["score"]].to_numpy()
        intercept, slope = coefs = by_hand.platt(group.score.to_numpy(), group.label)
        briers = [
            ((group.label - p) ** 2).mean()
            for p in (group.score, by_hand.predict_probabilities(scores, coefs))
        ]
        assert list(fitted.loc[name]) == pytest.approx(
            [len(group), n_fraud, slope, intercept, *briers], rel=1e-7
        )


def test_recalibration_backtest_fits_on_earlier_rows_and_evaluates_on_later_rows(
    spark, awkward_dir
):
    backtest = collect_as_pandas(
        releases.recalibration_backtest(spark, awkward_dir)
    ).set_index("model_name")
    predictions = (
        run_sql(LABELLED_PREDICTIONS, awkward_dir)
        .to_pandas()
        .sort_values(["ts", "txn_id"])
    )
    for name, group in predictions.groupby("model_name"):
        train, holdout = group[: len(group) * 4 // 5], group[len(group) * 4 // 5 :]
        counts = train.groupby("score").label.agg(["sum", "size"])
        coefs = by_hand.platt(train.score.to_numpy(), train.label)
        calibrated = {
            "none": holdout.score,
            "platt": by_hand.predict_probabilities(
                holdout[["score"]].to_numpy(), coefs
            ),
            "isotonic": np.interp(
                holdout.score,
                counts.index,
                by_hand.isotonic(counts["sum"], counts["size"]),
            ),
        }
        briers = {
            method: ((holdout.label - scores) ** 2).mean()
            for method, scores in calibrated.items()
        }
        *metrics, best_method = backtest.loc[name]
        assert metrics == pytest.approx(
            [len(train), len(holdout), *briers.values()], rel=1e-7
        )
        assert best_method == min(briers, key=briers.get)
