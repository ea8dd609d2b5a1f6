"""Test the drift, label and health monitors: severity levels, sketches and persisted tables."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.support import assert_same_rows, at, collect_as_pandas, run_sql, write_table
from tillwatch.functions.verdicts import psi_alert, psi_verdict
from tillwatch.plans import drift, releases, serving
from tillwatch.plans.drift_sql import DAILY_STABILITY
from tillwatch.plans.ingestion_sql import CARD_TRANSACTIONS
from tillwatch.plans.inputs_sql import CURRENT_LABELS, LEDGER_FEATURES
from tillwatch.sources.records import create_small_df
from tillwatch.sources.store import Table


def test_psi_verdict_and_alert_at_threshold_boundaries(spark):
    psi_df = create_small_df(
        spark, [(None,), (0.1,), (0.25,), (0.2500001,)], "psi double"
    )
    result_df = psi_df.select(
        psi_verdict(psi_df.psi).substr(1, 5), psi_alert(psi_df.psi)
    )
    assert result_df.collect() == [
        (None, False),
        ("moder", False),
        ("major", False),
        ("major", True),
    ]


def test_daily_drift_backfills_and_reprocesses_days_against_saved_baseline(
    spark, tmp_path, out_dir
):
    def write_txns(name, n_hours, amount_fn):
        records = [
            (i, i % 3, at(days=29, hours=i), amount_fn(i), 0, at())
            for i in range(n_hours)
        ]
        write_table(tmp_path / name, "txns", records)
        return str(tmp_path / name)

    drift.daily_input_drift(spark, write_txns("stopped", 80, float), out_dir)
    full_dir = write_txns("whole", 140, float)
    assert_same_rows(
        drift.daily_input_drift(spark, full_dir, out_dir),
        run_sql(DAILY_STABILITY, full_dir),
    )

    corrected_dir = write_txns(
        "corrected", 140, lambda hour: float(hour - 48 if 48 <= hour < 72 else hour)
    )
    reprocessed_df = drift.daily_input_drift(
        spark, corrected_dir, out_dir, redo=[date(2026, 2, 1), date(2026, 2, 2)]
    )
    assert_same_rows(reprocessed_df, run_sql(DAILY_STABILITY, corrected_dir))


def test_approximate_feature_quantiles_are_within_error_bound(spark, small_dir):
    features = run_sql(LEDGER_FEATURES, small_dir).to_pandas()
    rows = drift.approx_feature_quantiles(spark, small_dir).collect()
    assert len(rows) == 60
    for feature, pct, n, estimate in rows:
        values = features[feature].dropna().to_numpy()
        assert (
            n == len(values)
            and estimate in values
            and by_hand.is_near_quantile(values, estimate, pct / 100)
        )


def test_wide_psi_is_exact_given_approximate_bin_edges(spark, awkward_dir):
    txns = run_sql(CARD_TRANSACTIONS, awkward_dir).to_pandas()
    baseline = txns[txns.ts < "2026-01-02"]
    current = txns[txns.ts >= "2026-01-02"]
    rows = drift.approx_psi_wide(spark, awkward_dir).collect()
    assert len(rows) == 29
    for feature, n_expected, n_actual, edges, psi, _ in rows:
        assert (n_expected, n_actual) == (len(baseline), len(current))
        assert all(
            by_hand.is_near_quantile(baseline[feature].dropna(), edges[k - 1], k / 10)
            for k in range(1, 10)
        )
        assert psi == pytest.approx(
            by_hand.population_stability_index(
                baseline[feature].to_numpy(), current[feature].to_numpy(), edges
            )
        )


def test_hourly_service_health_deduplicates_calls(spark, awkward_dir):
    calls = pd.read_parquet(f"{awkward_dir}/service_log.parquet").drop_duplicates(
        "call_id"
    )
    endpoint = calls.route.where(calls.route.isin(["/predict", "/health"]), "other")
    groups = calls.groupby([calls.called_at.dt.floor("h"), endpoint])
    rows = serving.service_health(spark, awkward_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups.get_group((pd.Timestamp(row.hour_start), row.endpoint))
        valid_latencies = group.latency_ms[
            np.isfinite(group.latency_ms) & (group.latency_ms >= 0)
        ]
        n_4xx, n_5xx = (
            group.status_code.between(low, low + 99).sum() for low in (400, 500)
        )
        assert row[2:7] == (
            len(group),
            n_4xx,
            n_5xx,
            n_5xx / len(group),
            len(valid_latencies),
        )
        assert all(
            by_hand.is_near_quantile(valid_latencies, row[f"p{pct}_ms"], pct / 100)
            for pct in (50, 95, 99)
        )


def test_label_feedback_upsert_is_incremental_and_idempotent(
    spark, awkward_dir, out_dir
):
    releases.apply_label_feedback(
        spark, awkward_dir, out_dir, as_of=datetime(2026, 3, 1)
    )
    for _ in range(2):
        labels_df = releases.apply_label_feedback(spark, awkward_dir, out_dir)
        assert_same_rows(labels_df, run_sql(CURRENT_LABELS, awkward_dir))
    quarantined = collect_as_pandas(Table(spark, f"{out_dir}/set_aside").read())
    assert quarantined.feedback_id.is_unique and set(quarantined.reason) == {
        "no verdict",
        "unknown transaction",
    }
