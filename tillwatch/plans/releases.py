"""Jobs that process delayed label feedback and use it to evaluate released models."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tillwatch.models.live_calibration import LiveCalibrator
from tillwatch.models.promotion import gate_releases, rank_models
from tillwatch.models.recalibration import apply_platt, backtest_corrections, fit_platt
from tillwatch.operators import monitors
from tillwatch.operators.bootstrap import Bootstrap
from tillwatch.operators.labels import current_labels, report_delays, rejected_reports
from tillwatch.operators.thresholds import backtest_thresholds
from tillwatch.plans.inputs import judged_predictions
from tillwatch.policy import COSTS, LABELS_AS_OF, MATURITY_LAG, SEED, Costs
from tillwatch.sources.store import Outputs
from tillwatch.sources.tables import read_table
from tillwatch.sources.transactions import read_ledger
from tillwatch.sources.workspace import materialise


def apply_label_feedback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = LABELS_AS_OF,
    maturity_lag: timedelta = MATURITY_LAG,
) -> DataFrame:
    """Upsert label feedback reported up to `as_of` into the `labels` table, flagging mature labels.

    Reports with no valid label or no matching transaction are written to `set_aside`.
    """
    outputs = Outputs.at(spark, out_dir, "apply_label_feedback")
    txns_df = read_ledger(spark, data_dir)
    feedback_df = read_table(spark, data_dir, "label_feedback")
    outputs.table("set_aside").replace(rejected_reports(feedback_df, txns_df))
    labels_df = current_labels(
        txns_df.select("txn_id", "ts", "is_fraud"), feedback_df, as_of, maturity_lag
    ).drop("is_fraud")
    table = outputs.table("labels", key=["txn_id"])
    if not table.exists():
        return table.replace(labels_df)
    table.add(labels_df.exceptAll(table.read()))
    return table.read()


def label_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of fraud reporting delays in days, to help choose the label maturity lag."""
    return report_delays(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "label_feedback")
    )


def labelled_predictions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LABELS_AS_OF,
    maturity_lag: timedelta = MATURITY_LAG,
) -> DataFrame:
    """Join each released model's logged predictions to mature labels, the only labels valid for evaluation."""
    return judged_predictions(spark, data_dir, as_of, maturity_lag)


def compare_models(
    spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = SEED
) -> DataFrame:
    """Report each released model's PR-AUC, confidence interval and base rate, and flag the best model."""
    return rank_models(
        _load_labelled_predictions(spark, data_dir),
        "model_name",
        Bootstrap(resamples, seed=seed),
    )


def promotion_gate(
    spark: SparkSession, data_dir: str, resamples: int = 2000, seed: int = SEED
) -> DataFrame:
    """Promote a release only if it outperforms its incumbent in a paired bootstrap on transactions both scored."""
    return gate_releases(
        _load_labelled_predictions(spark, data_dir),
        _read_releases(spark, data_dir),
        Bootstrap(resamples, seed=seed),
    )


def shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release's daily decisions with its incumbent's, without requiring labels."""
    return monitors.shadow_agreement(
        read_table(spark, data_dir, "prediction_log"), _read_releases(spark, data_dir)
    )


def threshold_backtest(
    spark: SparkSession, data_dir: str, costs: Costs = COSTS
) -> DataFrame:
    """Select each release's minimum-cost threshold on earlier transactions and evaluate it on later ones."""
    return backtest_thresholds(
        _load_labelled_predictions(spark, data_dir),
        _read_releases(spark, data_dir),
        costs=costs,
    )


def weekly_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect concept drift by flagging weeks when a release's rolling PR-AUC is over 20% below its baseline."""
    return monitors.weekly_ranking(
        judged_predictions(spark, data_dir), _read_releases(spark, data_dir)
    )


def weekly_calibration(
    spark: SparkSession, data_dir: str, tolerance: float = monitors.BRIER_TOLERANCE
) -> DataFrame:
    """Track each release's weekly Brier score and calibration error, and flag when recalibration is needed."""
    return monitors.weekly_reliability(
        judged_predictions(spark, data_dir), _read_releases(spark, data_dir), tolerance
    )


def platt_recalibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit Platt scaling per release, write it to `corrections`, and report Brier scores before and after."""
    labelled_df = _load_labelled_predictions(spark, data_dir)
    calibrations_df = (
        Outputs.at(spark, out_dir, "platt_recalibration")
        .table("corrections")
        .replace(fit_platt(labelled_df))
    )
    return (
        apply_platt(labelled_df, calibrations_df)
        .groupBy("model_name")
        .agg(
            count("*").alias("n"),
            F.sum("label").alias("n_fraud"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            avg((col("label") - col("score")) ** 2).alias("brier_before"),
            avg((col("label") - col("calibrated")) ** 2).alias("brier_after"),
        )
    )


def recalibration_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sigmoid, isotonic or no calibration for each release by evaluating on later transactions.

    Isotonic calibration always scores best in-sample, so the comparison must use held-out data.
    """
    return backtest_corrections(_load_labelled_predictions(spark, data_dir))


def recalibrate_live_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    maturity_lag: timedelta = MATURITY_LAG,
    brier_factor: float = monitors.BRIER_TOLERANCE,
) -> DataFrame:
    """Check each release every Monday, refit its calibration if needed, and apply it to subsequent scores.

    Each check is point-in-time: it uses only the predictions, transactions and feedback available by then.
    It triggers a refit if the Brier score on newly matured labels exceeds `brier_factor` times the baseline,
    or if the mean score had a sustained shift in the last week. Missing checks are backfilled into `checks`
    with their calibrations, and `scores` is derived from that table.
    """
    outputs = Outputs.at(spark, out_dir, "recalibrate_live_scores")
    table_names = ("prediction_log", "model_releases", "txns", "label_feedback")
    calibrator = LiveCalibrator(
        *(read_table(spark, data_dir, name) for name in table_names),
        maturity_lag,
        brier_factor
    )
    return outputs.table("scores").replace(
        calibrator.corrected(calibrator.catch_up(outputs.table("checks")))
    )


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(judged_predictions(spark, data_dir))


def _read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_releases")
