"""Jobs that monitor feature and score drift, which can be measured without labels."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, posexplode, when

from tillwatch.functions.clock import to_calendar_date, timestamp_lit, week_start
from tillwatch.operators import monitors
from tillwatch.operators.drift import DriftBaseline
from tillwatch.operators.features import engineer, engineer_features_since
from tillwatch.operators.health import ALERT_PERIOD, period_health
from tillwatch.operators.incidents import MonitorSignal, incidents
from tillwatch.operators.quantiles import sketched_quantiles
from tillwatch.plans.inputs import (
    judged_predictions,
    ledger_features,
    split_features,
    stored_features,
)
from tillwatch.plans.releases import weekly_pr_auc
from tillwatch.policy import CORE_FEATURES, DRIFT_BASELINE_END, FEATURES
from tillwatch.session import run_concurrently
from tillwatch.sources.card_csv import MEASURES
from tillwatch.sources.requests import parse_distinct_requests, get_valid_requests
from tillwatch.sources.store import Outputs
from tillwatch.sources.tables import read_table
from tillwatch.sources.transactions import read_card_file, read_ledger
from tillwatch.sources.workspace import materialise

PERCENTILES = (10, 20, 30, 40, 50, 60, 70, 80, 90, 95)
SECOND_EXPORT_DAY = datetime(2026, 1, 2)


def psi_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) and verdict between the train and test sets."""
    features, split = split_features(spark, data_dir)
    report = DriftBaseline.fit(split.train(features)).report(split.test(features))
    return report.select("feature", "n_expected", "n_actual", "psi", "verdict")


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train and test rows per feature and bin, using the training deciles as bin edges."""
    features, split = split_features(spark, data_dir)
    bins = DriftBaseline.fit(split.train(features)).bins(split.test(features))
    return bins.withColumnsRenamed({"n_expected": "n_train", "n_actual": "n_test"})


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of every feature in one pass."""
    features = stored_features(spark) or engineer(read_ledger(spark, data_dir))
    sketches = sketched_quantiles(
        features, FEATURES, [pct / 100 for pct in percentiles]
    )
    exploded = sketches.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "pct")
    )
    return exploded.select(
        "feature", "pct", "n", get("estimates", "index").alias("estimate")
    )


def approx_psi_wide(
    spark: SparkSession, data_dir: str, baseline_end: datetime = SECOND_EXPORT_DAY
) -> DataFrame:
    """Compute PSI for all 29 numeric columns of the card exports at once, using approximate deciles."""
    txns = read_card_file(spark, data_dir)
    in_baseline = col("ts") < timestamp_lit(baseline_end)
    baseline = DriftBaseline.fit(
        txns.filter(in_baseline),
        ["amount", *(name.lower() for name in MEASURES)],
        exact=False,
    )
    edges = when(col("n_actual") > 0, col("edges")).alias("edges")
    return baseline.report(txns.filter(~in_baseline)).select(
        "feature", "n_expected", "n_actual", edges, "psi", "verdict"
    )


def daily_input_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    baseline_end: datetime = DRIFT_BASELINE_END,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Incrementally update the `drift` table with daily PSI per feature against the stored `baseline`.

    A run starts at the earliest day that is missing from the table, has a changed transaction count, or is
    listed in `redo`. All later days are recomputed too, because a late-arriving transaction changes the
    history features of the card's subsequent transactions. Only the first run builds features for the full ledger.
    """
    outputs = Outputs.at(spark, out_dir, "daily_input_drift")
    txns = read_ledger(spark, data_dir)
    baseline_table = outputs.table("baseline")
    drift_table = outputs.table("drift", key=["day"])
    in_baseline = col("ts") < timestamp_lit(baseline_end)

    def get_monitored_rows(df: DataFrame) -> DataFrame:
        return df.filter(~in_baseline).withColumn("day", to_calendar_date("ts"))

    if drift_table.exists():
        first_day = _first_day_to_refresh(
            get_monitored_rows(txns), drift_table.read(), redo
        )
        if first_day is None:
            return drift_table.read()
        pending = get_monitored_rows(
            engineer_features_since(txns, datetime.combine(first_day, time()))
        )
    else:
        features = ledger_features(spark, data_dir)
        if not baseline_table.exists():
            baseline_table.replace(
                DriftBaseline.fit(features.filter(in_baseline)).to_frame(spark)
            )
        pending = get_monitored_rows(features)
    drift = DriftBaseline.from_frame(baseline_table.read()).compare(pending, ["day"])
    drift_table.add(drift.select("day", "feature", "n", "psi", "verdict", "alert"))
    return drift_table.read()


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's feature values in scoring requests with the training distribution."""
    features, split = split_features(spark, data_dir)
    baseline = DriftBaseline.fit(split.train(features))
    requests = get_valid_requests(
        parse_distinct_requests(read_table(spark, data_dir, "score_requests"))
    )
    weekly_drift = baseline.compare(
        requests.withColumn("week_start", week_start("received_at")), ["week_start"]
    )
    return weekly_drift.join(baseline.to_frame(spark), "feature").selectExpr(
        "week_start",
        "feature",
        "n",
        "expected_mean AS train_mean",
        "mean AS served_mean",
        "psi",
        "verdict",
    )


def prediction_drift(
    spark: SparkSession, data_dir: str, max_shift: float = monitors.MAX_SHIFT
) -> DataFrame:
    """Flag days and three-day streaks on which a model's mean score deviates from its trailing 30-day mean."""
    return monitors.mean_score_drift(
        read_table(spark, data_dir, "prediction_log"), max_shift
    )


def score_histogram_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's daily score histogram with its trailing 30-day histogram."""
    return monitors.score_shape_drift(read_table(spark, data_dir, "prediction_log"))


def retrain_triggers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Determine for each day whether input drift, PR-AUC decay or the monthly schedule triggers retraining."""
    drift, weekly_metrics = run_concurrently(
        spark,
        lambda: daily_input_drift(spark, data_dir, out_dir),
        lambda: weekly_pr_auc(spark, data_dir),
    )
    return monitors.retraining_decisions(drift, weekly_metrics)


def monitoring_incidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all five monitors and write their alerts to `incidents`, each with its time range, worst value and action.

    Late-arriving rows can merge, split or close past incidents, so every run recomputes and overwrites the table.
    """
    releases, service_log = (
        read_table(spark, data_dir, name) for name in ("model_releases", "service_log")
    )
    input_drift, labelled = run_concurrently(
        spark,
        lambda: daily_input_drift(spark, data_dir),
        lambda: materialise(judged_predictions(spark, data_dir)),
    )
    input_drift = input_drift.filter(col("feature").isin(*CORE_FEATURES))
    score_drift = prediction_drift(spark, data_dir)
    health = period_health(service_log.drop("route").distinct())
    ranking = monitors.weekly_ranking(labelled, releases)
    reliability = monitors.weekly_reliability(labelled, releases)

    model = col("model_name")
    day = ("day", timedelta(days=1))
    week = ("week_start", timedelta(days=7))
    shift = expr("abs(mean_score - baseline_mean)")
    decay = expr("baseline_pr_auc - rolling_pr_auc")
    period = ("period_start", ALERT_PERIOD)
    signals = [
        MonitorSignal(
            "input_drift",
            "investigate",
            input_drift,
            col("feature"),
            *day,
            "alert",
            col("psi")
        ),
        MonitorSignal(
            "prediction_drift",
            "investigate",
            score_drift,
            model,
            *day,
            "sustained",
            shift
        ),
        MonitorSignal(
            "concept_drift", "retrain", ranking, model, *week, "retrain", decay
        ),
        MonitorSignal(
            "calibration",
            "recalibrate",
            reliability,
            model,
            *week,
            "recalibrate",
            col("brier")
        ),
        MonitorSignal(
            "service_health",
            "investigate",
            health,
            lit("service"),
            *period,
            "alert",
            col("error_rate")
        ),
    ]
    return (
        Outputs.at(spark, out_dir, "monitoring_incidents")
        .table("incidents")
        .replace(incidents(signals))
    )


def _first_day_to_refresh(
    txns: DataFrame, stored_drift: DataFrame, forced_days: Sequence[date]
) -> date | None:
    daily_counts = txns.groupBy("day").agg(count("*").alias("n"))
    first_stale_day = (
        daily_counts.join(stored_drift, ["day", "n"], "left_anti")
        .agg(F.min("day"))
        .first()[0]
    )
    return min(filter(None, [first_stale_day, *forced_days]), default=None)
