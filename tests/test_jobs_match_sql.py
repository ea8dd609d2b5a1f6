"""Test that every job expressible in SQL matches its reference query on typical, edge-case and minimal tables."""

import pytest

from tests.bare_tables import CONTENT_KINDS, write_minimal_tables
from tests.support import assert_same_rows, in_background, run_sql
from tillwatch.plans import (
    datasets,
    datasets_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    inputs_sql,
    releases,
    releases_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)

SQL_BY_JOB = {
    ingestion.load_card_file: ingestion_sql.CARD_TRANSACTIONS,
    ingestion.load_transactions: ingestion_sql.TRANSACTIONS_BY_PREFERENCE,
    ingestion.merge_txn_feed: ingestion_sql.MERGED_LEDGER,
    features.point_in_time_features: inputs_sql.LEDGER_FEATURES,
    features.refresh_features: features_sql.FEATURE_CHANGES,
    features.sql_feature_table: features_sql.LABEL_FREE_FEATURES,
    features.card_file_features: features_sql.CARD_FEATURES,
    features.velocity_windows: features_sql.VELOCITY_BY_WINDOW,
    features.rule_signal: features_sql.RISK_RULES,
    features.prior_fraud_rate: features_sql.TRAIN_FRAUD_HISTORY,
    features.prior_reported_fraud: features_sql.REPORTED_FRAUD_HISTORY,
    features.leakage_check: features_sql.LOOK_AHEAD_AUDIT,
    features.feature_parity: features_sql.VELOCITY_PARITY,
    features.late_arrival_skew: features_sql.ARRIVAL_SKEW,
    datasets.temporal_split: datasets_sql.INDEXED_SPLIT,
    datasets.split_summary: datasets_sql.SPLIT_SUMMARY,
    datasets.walk_forward_folds: datasets_sql.EXPANDING_FOLDS,
    datasets.class_weights: datasets_sql.FOLD_CLASS_WEIGHTS,
    datasets.earliest_train_rows: datasets_sql.FIRST_TRAIN_ROWS,
    datasets.fit_preprocessor: datasets_sql.SCALINGS,
    datasets.standardised_features: datasets_sql.MODEL_MATRIX,
    evaluation.core_metrics: evaluation_sql.RANKING_METRICS,
    evaluation.pr_auc_variants: evaluation_sql.PR_AREAS,
    evaluation.cost_curve: evaluation_sql.COSTS_BY_THRESHOLD,
    evaluation.cost_threshold: evaluation_sql.MIN_COST_THRESHOLDS,
    evaluation.confusion_at_threshold: evaluation_sql.CONFUSION_MATRICES,
    evaluation.always_negative_baseline: evaluation_sql.ALWAYS_NEGATIVE_BASELINE,
    evaluation.calibration_table: evaluation_sql.RELIABILITY,
    releases.apply_label_feedback: inputs_sql.CURRENT_LABELS,
    releases.label_delay_curve: releases_sql.REPORT_DELAYS,
    releases.labelled_predictions: inputs_sql.LABELLED_PREDICTIONS,
    releases.shadow_comparison: releases_sql.SHADOW_AGREEMENT,
    releases.threshold_backtest: releases_sql.BACKTESTED_THRESHOLDS,
    releases.weekly_pr_auc: releases_sql.WEEKLY_RANKING,
    releases.weekly_calibration: releases_sql.WEEKLY_RELIABILITY,
    drift.psi_by_feature: drift_sql.TRAIN_TEST_STABILITY,
    drift.feature_histograms: drift_sql.TRAIN_TEST_HISTOGRAMS,
    drift.daily_input_drift: drift_sql.DAILY_STABILITY,
    drift.train_serve_skew: drift_sql.WEEKLY_SERVING_STABILITY,
    drift.prediction_drift: drift_sql.MEAN_SCORE_DRIFT,
    drift.score_histogram_drift: drift_sql.SCORE_SHAPE_DRIFT,
    drift.retrain_triggers: drift_sql.RETRAINING_DECISIONS,
    serving.validate_requests: serving_sql.REQUEST_PROBLEMS,
    serving.batch_score_requests: serving_sql.RESPONSES,
    serving.score_transactions: serving_sql.LEDGER_DECISIONS,
    streams.stream_card_files: streams_sql.LOAD_RECORDS,
    streams.stream_velocity: streams_sql.CORRECTED_VELOCITY,
    streams.stream_score_transactions: streams_sql.DECISIONS_ON_ARRIVAL,
    streams.stream_score_requests: streams_sql.TIMED_RESPONSES,
    streams.stream_input_drift: streams_sql.DAILY_SERVING_STABILITY,
    streams.stream_feedback_join: streams_sql.CURRENT_OUTCOMES,
    streams.stream_service_health: streams_sql.PERIOD_HEALTH,
}


@pytest.fixture(scope="module", params=["awkward_dir", "tiny_dir", *CONTENT_KINDS])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(request, tables, tmp_path_factory):
    if tables not in CONTENT_KINDS:
        return request.getfixturevalue(tables)
    directory = tmp_path_factory.mktemp("bare")
    write_minimal_tables(directory, tables)
    return str(directory)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently and yield their futures. On small tables a single job leaves most cores idle."""
    selected_jobs = (
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    )
    with in_background(
        selected_jobs, lambda job: job(spark, data_dir).toArrow()
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(job, tables, data_dir, results):
    expected = run_sql(SQL_BY_JOB[job], data_dir)
    assert len(expected) or tables in CONTENT_KINDS
    assert_same_rows(results[job].result(), expected)
