"""Leakage-free target encodings of each card's fraud history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, when

from tillwatch.functions.clock import duration_to_micros, to_micros
from tillwatch.functions.numbers import is_valid_label
from tillwatch.operators.joins import latest_per_key, lookup_join
from tillwatch.operators.labels import valid_reports
from tillwatch.operators.ordering import BlockedWindow
from tillwatch.operators.splits import TemporalSplit
from tillwatch.sources.workspace import materialise


def train_fraud_history(
    txns: DataFrame, split: TemporalSplit, label_lag: timedelta = timedelta(0)
) -> DataFrame:
    """For each transaction, compute the fraud rate of the same card's training rows more than `label_lag` older."""
    label = when(is_valid_label("is_fraud") & split.is_train, col("is_fraud"))
    events = txns.withColumns({"_at": to_micros("ts"), "_y": label, "_asks": lit(True)})
    if label_lag:
        lagged_cols = {
            "_at": col("_at") + duration_to_micros(label_lag),
            "_asks": lit(False),
        }
        events = (
            events.dropna(subset="_y")
            .withColumns(lagged_cols)
            .union(events.withColumn("_y", lit(None)))
        )
    history = BlockedWindow.plan(events, ["card_id"], "_at", "txn_id").running(
        events,
        earlier={
            "n_prior": col("_y").isNotNull().cast("int"),
            "n_prior_fraud": col("_y"),
        },
    )
    fraud_rate = try_divide("n_prior_fraud", "n_prior")
    return history.filter("_asks").select(
        "txn_id", "n_prior", "n_prior_fraud", fraud_rate.alias("prior_fraud_rate")
    )


def reported_fraud_history(txns: DataFrame, feedback: DataFrame) -> DataFrame:
    """For each transaction, aggregate the labels reported by that time for the card's earlier transactions.

    Each report that changes a label becomes a +1 or -1 delta on the card's timeline, and each transaction
    takes the running sum of the preceding deltas. This avoids joining transactions to their history.
    """
    changes = lookup_join(
        _verdict_changes(feedback),
        txns.select("txn_id", "card_id", "ts"),
        ["txn_id"],
        "feedback_id",
        "inner",
    )
    deltas = changes.select(
        "card_id",
        to_micros(greatest("ts", "reported_at")).alias("_at"),
        col("feedback_id").alias("_id"),
        "_first_verdict",
        "_fraud_change",
    )
    payments = txns.select(
        "card_id", to_micros("ts").alias("_at"), col("txn_id").alias("_id")
    )
    events = payments.unionByName(materialise(deltas), allowMissingColumns=True)
    history = BlockedWindow.plan(events, ["card_id"], "_at", "_id").running(
        events,
        earlier={
            "n_reported": col("_first_verdict"),
            "n_reported_fraud": col("_fraud_change"),
        },
    )
    return history.filter(col("_first_verdict").isNull()).select(
        col("_id").alias("txn_id"),
        "n_reported",
        "n_reported_fraud",
        try_divide("n_reported_fraud", "n_reported").alias("reported_fraud_rate"),
    )


def _verdict_changes(feedback: DataFrame) -> DataFrame:
    reports = valid_reports(feedback)
    deduped_df = latest_per_key(reports, ["txn_id", "reported_at"], ["feedback_id"])
    lagged_df = BlockedWindow.plan(reports, ["txn_id"], "reported_at").lag(
        deduped_df, "is_fraud", "_before"
    )
    changes = lagged_df.filter(~col("is_fraud").eqNullSafe(col("_before"))).select(
        "txn_id",
        "feedback_id",
        "reported_at",
        col("_before").isNull().cast("int").alias("_first_verdict"),
        (col("is_fraud") - coalesce("_before", lit(0))).alias("_fraud_change"),
    )
    return materialise(changes)
