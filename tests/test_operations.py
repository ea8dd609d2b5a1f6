"""Test the jobs that act on monitoring results, against pandas references and hand-computed cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests import by_hand
from tests.support import assert_same_rows, at, collect_as_pandas, run_sql, write_table
from tillwatch.operators.incidents import MonitorSignal, incidents
from tillwatch.plans import drift, drift_sql, releases, releases_sql, streams_sql
from tillwatch.sources.records import create_small_df
from tillwatch.sources.store import Table
from tillwatch.sources.tables import SCHEMAS


def copy_tables(source, target, **filters):
    for name, predicate in filters.items():
        columns = ", ".join(field.split()[0] for field in SCHEMAS[name].split(", "))
        rows = run_sql(
            f"SELECT {columns} FROM {name} WHERE {predicate}", source
        ).to_pylist()
        write_table(target, name, [tuple(row.values()) for row in rows])
    return str(target)


def test_daily_drift_includes_late_arriving_transactions_after_restart(
    spark, small_dir, tmp_path, out_dir
):
    drift.daily_input_drift(
        spark,
        copy_tables(small_dir, tmp_path, txns="arrived_at < '2026-03-15'"),
        out_dir,
    )
    assert_same_rows(
        drift.daily_input_drift(spark, small_dir, out_dir),
        run_sql(drift_sql.DAILY_STABILITY, small_dir),
    )


def test_non_alerting_or_missing_period_ends_incident(spark):
    days = [
        ("a", 1, 0.3),
        ("a", 2, 0.5),
        ("a", 3, 0.0),
        ("a", 4, 0.4),
        ("a", 6, 0.6),
        ("b", 5, 0.7),
        ("b", 9, 0.0),
    ]
    records = [
        (name, date(2026, 1, day), value, value > 0) for name, day, value in days
    ]
    df = create_small_df(
        spark, records, "name string, day date, psi double, alert boolean"
    )
    result_df = incidents(
        [
            MonitorSignal(
                "drift",
                "look",
                df,
                col("name"),
                "day",
                timedelta(days=1),
                "alert",
                col("psi"),
            )
        ]
    )
    spans_df = result_df.selectExpr(
        "subject",
        "day(started_at)",
        "day(ended_at)",
        "n_periods",
        "worst_value",
        "ongoing",
    )
    assert sorted(spans_df.collect()) == [
        ("a", 1, 3, 2, 0.5, False),
        ("a", 4, 5, 1, 0.4, False),
        ("a", 6, 7, 1, 0.6, True),
        ("b", 5, 6, 1, 0.7, False),
    ]


def test_incidents_cover_every_alert_from_all_monitors(spark, tiny_dir):
    alert_queries = {
        "input_drift": (
            drift_sql.DAILY_STABILITY,
            "alert AND feature != 'txns_prior_lifetime'",
            "psi",
        ),
        "prediction_drift": (
            drift_sql.MEAN_SCORE_DRIFT,
            "sustained",
            "abs(mean_score - baseline_mean)",
        ),
        "concept_drift": (
            releases_sql.WEEKLY_RANKING,
            "retrain",
            "baseline_pr_auc - rolling_pr_auc",
        ),
        "calibration": (releases_sql.WEEKLY_RELIABILITY, "recalibrate", "brier"),
        "service_health": (streams_sql.PERIOD_HEALTH, "alert", "error_rate"),
    }
    all_incidents = collect_as_pandas(drift.monitoring_incidents(spark, tiny_dir))
    for signal, (sql, predicate, value_expr) in alert_queries.items():
        values = run_sql(
            f"SELECT {value_expr} AS value FROM ({sql}) WHERE {predicate}", tiny_dir
        )["value"].to_pylist()
        signal_incidents = all_incidents[all_incidents.signal == signal]
        assert signal_incidents.n_periods.sum() == len(values)
        assert max(signal_incidents.worst_value, default=0) == pytest.approx(
            max(values, default=0)
        )


def query_visible_predictions(as_of, data_dir) -> pd.DataFrame:
    sql = f"""
        SELECT model_name, baseline_brier, ts, score, coalesce(verdict, is_fraud) AS label
        FROM (SELECT model_name, txn_id, arg_max(score, (scored_at, score)) AS score FROM prediction_log
              WHERE score BETWEEN 0 AND 1 AND scored_at < '{as_of}' GROUP BY ALL)
        JOIN model_releases USING (model_name) JOIN txns USING (txn_id)
        LEFT JOIN (SELECT txn_id, arg_max(is_fraud, (reported_at, feedback_id)) AS verdict FROM label_feedback
                   WHERE is_fraud IN (0, 1) AND reported_at <= '{as_of}' GROUP BY ALL) USING (txn_id)
        WHERE arrived_at < '{as_of}' AND ts <= '{as_of - timedelta(days=28)}' AND label IN (0, 1)
    """
    return run_sql(sql, data_dir).to_pandas()


def test_live_recalibration_is_point_in_time_correct_across_restart(
    spark, tiny_dir, tmp_path, out_dir
):
    unfiltered = dict.fromkeys(("txns", "label_feedback", "model_releases"), "true")
    partial_dir = copy_tables(
        tiny_dir, tmp_path, prediction_log="scored_at < '2026-03-11'", **unfiltered
    )
    releases.recalibrate_live_scores(spark, partial_dir, out_dir)
    result = collect_as_pandas(
        releases.recalibrate_live_scores(spark, tiny_dir, out_dir)
    )
    checks = collect_as_pandas(Table(spark, f"{out_dir}/checks").read())
    assert not checks.duplicated(["model_name", "checked_on"]).any()
    assert not result.duplicated(["model_name", "txn_id"]).any()

    expected = result.assign(corrected_on=None, reason=None, calibrated=result.score)
    sustained = (
        run_sql(drift_sql.MEAN_SCORE_DRIFT, tiny_dir).to_pandas().query("sustained")
    )
    for monday in pd.date_range("2026-01-05", result.scored_at.max(), freq="7D"):
        for name, visible in query_visible_predictions(monday, tiny_dir).groupby(
            "model_name"
        ):
            recent, drift_days = (
                visible[visible.ts >= monday - timedelta(days=35)],
                sustained.day[sustained.model_name == name],
            )
            is_degraded = (
                (recent.label - recent.score) ** 2
            ).mean() > 1.2 * visible.baseline_brier.iloc[0]
            has_drift = any(0 < (monday.date() - day).days <= 7 for day in drift_days)
            if (
                (is_degraded or has_drift)
                and visible.label.nunique() > 1
                and visible.score.nunique() > 1
            ):
                coefs = by_hand.platt(
                    visible.score.to_numpy(), visible.label.to_numpy(int)
                )
                mask = (expected.model_name == name) & (expected.scored_at >= monday)
                scores = expected.loc[mask, ["score"]].to_numpy()
                expected.loc[mask, ["corrected_on", "reason"]] = monday.date(), (
                    "brier" if is_degraded else "score_drift"
                )
                expected.loc[mask, "calibrated"] = by_hand.predict_probabilities(
                    scores, coefs
                )
    assert expected.reason.count() > 100
    pd.testing.assert_frame_equal(result, expected, atol=1e-6)


@pytest.fixture
def one_release(tmp_path):
    """Write two weeks of data for one model, with the fraud scored highest in week one and lowest in week two."""
    cases = [(4, 0.8, 1), (5, 0.2, 0), (6, 0.1, 0), (11, 0.6, 0), (12, 0.4, 1)]
    txns = [
        (n, 7, at(days=day), 1.0, label, at(days=day))
        for n, (day, _, label) in enumerate(cases)
    ]
    write_table(tmp_path, "txns", txns)
    write_table(
        tmp_path,
        "prediction_log",
        [(n, "m", at(days=day), score) for n, (day, score, _) in enumerate(cases)],
    )
    write_table(tmp_path, "model_releases", [("m", None, at(), 0.3, 1.0, 0.1)])
    write_table(tmp_path, "label_feedback", [])
    return str(tmp_path)


def test_weekly_metrics_match_hand_computed_values(spark, one_release):
    ranking = collect_as_pandas(
        releases.weekly_pr_auc(spark, one_release), "week_start"
    )
    assert list(ranking.week_start) == [date(2026, 1, 5), date(2026, 1, 12)]
    np.testing.assert_allclose(
        ranking[["pr_auc", "rolling_pr_auc"]], [[1, 1], [1 / 2, (1 + 2 / 3) / 2]]
    )
    calibration = collect_as_pandas(
        releases.weekly_calibration(spark, one_release), "week_start"
    )
    np.testing.assert_allclose(
        calibration[["brier", "calibration_error"]], [[0.09 / 3, 0.5 / 3], [0.36, 0.6]]
    )
    assert list(calibration.recalibrate) == [False, True] and not ranking.retrain.any()
