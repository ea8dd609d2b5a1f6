"""Compare bootstrap confidence intervals with a classic row-resampling bootstrap."""

import numpy as np
import pytest

from tests import by_hand
from tests.support import collect_as_pandas, run_sql, write_table
from tillwatch.operators.ranking import score_curve, valid_score_pairs
from tillwatch.plans import evaluation, releases
from tillwatch.plans.inputs import holdout_scores
from tillwatch.plans.inputs_sql import LABELLED_PREDICTIONS
from tillwatch.sources.store import Table
from tillwatch.sources.tables import read_table


def assert_close_to_reference_bootstrap(actual, reference):
    """Assert that (mean, lower, upper) or (lower, upper) matches the reference to within 15% of its interval width."""
    np.testing.assert_allclose(
        actual,
        reference[-len(actual) :],
        rtol=0,
        atol=0.15 * (reference[2] - reference[1]),
    )


def gap(metric):
    return lambda labels, scores_a, scores_b: metric(labels, scores_a) - metric(
        labels, scores_b
    )


def columns(pdf, *names):
    return [pdf[name].to_numpy() for name in names]


@pytest.fixture(scope="module")
def pairs(spark, awkward_dir):
    return valid_score_pairs(read_table(spark, awkward_dir, "holdout_scores"), "y")


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
def test_confidence_interval_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels, scores = columns(
        collect_as_pandas(holdout_scores(spark, data_dir, "score_a")), "label", "score"
    )
    row = evaluation.bootstrap_pr_auc_ci(spark, data_dir).first()
    assert row[:4] == pytest.approx(
        (len(labels), labels.sum(), by_hand.average_precision(labels, scores), 2000)
    )
    assert_close_to_reference_bootstrap(
        row[4:], by_hand.bootstrap_summary(by_hand.average_precision, labels, scores)
    )


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
def test_paired_difference_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_df = valid_score_pairs(read_table(spark, data_dir, "holdout_scores"), "y")
    arrays = columns(collect_as_pandas(valid_df), "label", "score_a", "score_b")
    row = evaluation.paired_bootstrap_diff(spark, data_dir).first()
    assert row[:3] == pytest.approx(
        (len(arrays[0]), arrays[0].sum(), gap(by_hand.average_precision)(*arrays))
    )
    assert_close_to_reference_bootstrap(
        row[3:6], by_hand.bootstrap_summary(gap(by_hand.average_precision), *arrays)
    )
    assert (row.verdict == "A significantly better") == (row.ci_lo > 0)


def test_skips_resamples_without_fraud(spark, tmp_path):
    write_table(tmp_path, "holdout_scores", [(1, 1, 0.9, 0.9), (2, 0, 0.1, 0.1)])
    row = evaluation.bootstrap_pr_auc_ci(spark, str(tmp_path)).first()
    assert row.n_resamples == pytest.approx(2000 * (1 - np.exp(-1)), abs=100)
    assert (row.boot_mean, row.ci_lo, row.ci_hi) == (1, 1, 1)


@pytest.mark.parametrize("records", [[], [(1, 0, 0.9, 0.9)]])
@pytest.mark.parametrize(
    "job", [evaluation.bootstrap_pr_auc_ci, evaluation.paired_bootstrap_diff]
)
def test_raises_when_input_has_no_fraud(spark, tmp_path, job, records):
    write_table(tmp_path, "holdout_scores", records)
    with pytest.raises(ValueError, match="no fraud"):
        job(spark, str(tmp_path))


def test_inference_report_uses_interpolated_pr_auc(spark, awkward_dir, pairs):
    report = collect_as_pandas(
        evaluation.inference_report(spark, awkward_dir), "bin"
    ).set_index("section")
    estimates = report[["estimate", "ci_lo", "ci_hi"]]
    single = columns(
        collect_as_pandas(holdout_scores(spark, awkward_dir, "score_a")),
        "label",
        "score",
    )
    paired = columns(collect_as_pandas(pairs), "label", "score_a", "score_b")
    metric = by_hand.interpolated_area
    assert_close_to_reference_bootstrap(
        estimates.loc["pr_auc"],
        by_hand.bootstrap_summary(metric, *single, resamples=1000),
    )
    assert_close_to_reference_bootstrap(
        estimates.loc["difference"],
        by_hand.bootstrap_summary(gap(metric), *paired, resamples=1000),
    )
    assert report.n["calibration"].sum() == report.n["pr_auc"] == len(single[0])


def test_inference_report_from_csv_with_single_score_column(spark, tmp_path, out_dir):
    (tmp_path / "scores.csv").write_text("y,score_a\n1,0.95\n0,0.3\n,0.5\n0,NA\n1,7\n")
    report_df = evaluation.inference_report(
        spark, "", out_dir, csv_path=str(tmp_path / "scores.csv")
    )
    sections = sorted(row[:3] for row in report_df.collect())
    assert sections == [("calibration", 3, 1), ("calibration", 10, 1), ("pr_auc", 0, 2)]
    assert Table(spark, f"{out_dir}/input_rows").read().collect() == [(5, 3)]


def test_compare_models_evaluates_each_model_on_its_own_predictions(spark, awkward_dir):
    comparison = collect_as_pandas(
        releases.compare_models(spark, awkward_dir)
    ).set_index("model_name")
    for name, predictions in (
        run_sql(LABELLED_PREDICTIONS, awkward_dir).to_pandas().groupby("model_name")
    ):
        arrays = columns(predictions, "label", "score")
        assert comparison.pr_auc[name] == pytest.approx(
            by_hand.average_precision(*arrays)
        )
        reference = by_hand.bootstrap_summary(by_hand.average_precision, *arrays)
        assert_close_to_reference_bootstrap(
            [comparison.ci_lo[name], comparison.ci_hi[name]], reference
        )
    assert list(comparison.index[comparison.is_best]) == [comparison.pr_auc.idxmax()]


def test_promotion_gate_compares_release_with_incumbent(spark, awkward_dir):
    predictions = (
        run_sql(LABELLED_PREDICTIONS, awkward_dir).to_pandas().set_index("model_name")
    )
    paired_predictions = predictions.loc["second"].merge(
        predictions.loc["first"], on=["txn_id", "label"]
    )
    arrays = columns(paired_predictions, "label", "score_x", "score_y")
    rows_by_model = {
        row.model_name: row
        for row in releases.promotion_gate(spark, awkward_dir).collect()
    }
    challenger = rows_by_model.pop("second")
    assert (challenger.n, challenger.diff) == pytest.approx(
        (len(arrays[0]), gap(by_hand.average_precision)(*arrays))
    )
    assert_close_to_reference_bootstrap(
        [challenger.ci_lo, challenger.ci_hi],
        by_hand.bootstrap_summary(gap(by_hand.average_precision), *arrays),
    )
    assert challenger.promote == (challenger.ci_lo > 0)
    expected_unpaired = (0, 0, None, None, None, False)
    assert {name: row[2:] for name, row in rows_by_model.items()} == {
        "orphan": expected_unpaired,
        "idle": expected_unpaired,
    }
