"""Resolve fraud labels that arrive weeks after the transaction, and join them to predictions for evaluation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, extract, greatest, lit, when

from tillwatch.functions.clock import timestamp_lit
from tillwatch.functions.numbers import is_valid_label, is_probability
from tillwatch.operators.joins import broadcast_if_small, latest_per_key, lookup_join
from tillwatch.operators.ordering import BlockedWindow
from tillwatch.policy import LABELS_AS_OF, MATURITY_LAG
from tillwatch.sources.workspace import materialise


def valid_reports(feedback: DataFrame) -> DataFrame:
    """Return the reports with a non-null `txn_id` and a valid label."""
    return feedback.filter(col("txn_id").isNotNull() & is_valid_label("is_fraud"))


def latest_reports(feedback: DataFrame) -> DataFrame:
    """Return the latest valid report for each transaction, so that reversals supersede earlier reports."""
    return latest_per_key(
        valid_reports(feedback), ["txn_id"], ["reported_at", "feedback_id"]
    )


def rejected_reports(feedback: DataFrame, txns: DataFrame) -> DataFrame:
    """Return the distinct reports with an invalid label or no matching transaction, with a rejection reason."""
    known_txns = txns.select("txn_id", lit(True).alias("_known"))
    joined_df = lookup_join(
        feedback.distinct(),
        known_txns,
        ["txn_id"],
        "feedback_id",
        "left",
        like=feedback,
    )
    has_valid_label = coalesce(is_valid_label("is_fraud"), lit(False))
    reason = when(~has_valid_label, "no verdict").when(
        col("_known").isNull(), "unknown transaction"
    )
    return joined_df.select(*feedback.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def current_labels(
    txns: DataFrame,
    feedback: DataFrame,
    as_of: datetime = LABELS_AS_OF,
    maturity_lag: timedelta = MATURITY_LAG,
) -> DataFrame:
    """Add each transaction's `label` at `as_of`, taken from its latest report and falling back to the ledger.

    `label_source` records which was used, and `overturned` flags reports that contradict the ledger. A label
    is `mature` once the transaction is old enough for a chargeback to have arrived.
    """
    reports = latest_reports(
        feedback.filter(col("reported_at") <= timestamp_lit(as_of))
    )
    report_label = col("_reported")
    ledger_label = when(is_valid_label("is_fraud"), col("is_fraud"))
    source = (
        when(report_label.isNotNull(), "feedback")
        .when(ledger_label.isNotNull(), "ledger")
        .otherwise("none")
    )
    return txns.join(
        reports.select("txn_id", col("is_fraud").alias("_reported")), "txn_id", "left"
    ).select(
        *txns.columns,
        coalesce(report_label, ledger_label).alias("label"),
        source.alias("label_source"),
        coalesce(report_label != ledger_label, lit(False)).alias("overturned"),
        (col("ts") <= timestamp_lit(as_of - maturity_lag)).alias("mature"),
    )


def mature_labels(labels: DataFrame) -> DataFrame:
    """Return the mature, non-null labels for training or evaluation. Immature labels would inflate model metrics."""
    return labels.filter(col("mature") & col("label").isNotNull())


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest valid score for each model and transaction."""
    valid_df = predictions.filter(col("txn_id").isNotNull() & is_probability("score"))
    return latest_per_key(valid_df, ["model_name", "txn_id"], ["scored_at", "score"])


def label_predictions(
    predictions: DataFrame, releases: DataFrame, labels: DataFrame
) -> DataFrame:
    """Join the latest scores from registered models to their transactions' mature labels."""
    registered_df = predictions.join(
        broadcast_if_small(releases.select("model_name")), "model_name", "left_semi"
    )
    joined_df = latest_predictions(registered_df).join(mature_labels(labels), "txn_id")
    return joined_df.select("model_name", "txn_id", "ts", "score", "label")


def report_delays(txns: DataFrame, feedback: DataFrame) -> DataFrame:
    """Count fraudulent transactions by whole days until their first fraud report, with the cumulative share."""
    fraud_reports = valid_reports(feedback).filter(col("is_fraud") == 1)
    first_reports = fraud_reports.groupBy("txn_id").agg(
        F.min("reported_at").alias("reported_at")
    )
    delay_days = extract(lit("DAY"), col("reported_at") - col("ts"))
    delay_counts = materialise(
        first_reports.join(txns, "txn_id")
        .groupBy(greatest(delay_days, lit(0)).alias("delay_days"))
        .agg(count("*").alias("n"))
    )
    cumulative_df = BlockedWindow.plan(delay_counts, [], "delay_days").running(
        delay_counts, preceding={"_sooner": col("n")}, total={"_all": col("n")}
    )
    return cumulative_df.selectExpr(
        "delay_days", "n", "(_sooner + n) / _all AS share_reported"
    )
