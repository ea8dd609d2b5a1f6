"""Feature engineering for the model, and a model-independent rule-based risk score."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, hour, lit, log1p

from tillwatch.functions.clock import timestamp_lit, period_start
from tillwatch.functions.numbers import finite
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import with_row_index
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.velocity import with_velocity
from tillwatch.policy import FEATURES, VELOCITY_WINDOW

FEATURE_TABLE_COLUMNS = ("txn_id", "card_id", "ts", "is_fraud", *FEATURES)

# Risk rule thresholds, and the points each rule adds to the score.
HIGH_AMOUNT_QUANTILE = 0.95
DAYTIME_HOURS = (5, 22)
BUSY_CARD_PAYMENTS = 5
RULE_POINTS = {"high_amount": 4.0, "at_night": 2.5, "busy_card": 2.0}


def with_row_features(txns: DataFrame) -> DataFrame:
    """Add the row-level features, which need no history: a finite `amount`, `log_amount` and `hour`."""
    amount = finite("amount")
    return txns.withColumns(
        {"amount": amount, "log_amount": log1p(amount), "hour": hour("ts")}
    )


def engineer(txns: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute the six point-in-time features for each transaction, passing through the `keep` columns."""
    payments = txns.select("txn_id", "card_id", "ts", "is_fraud", "amount", *keep)
    velocity_df = with_velocity(payments, row_count="txns_prior_lifetime")
    return with_row_features(velocity_df).select(*FEATURE_TABLE_COLUMNS, *keep)


def engineer_features_since(txns: DataFrame, start: datetime) -> DataFrame:
    """Return the output of `engineer` from `start` onwards.

    Transactions before the lookback window are only counted per card, not sorted or shuffled.
    """
    in_lookback = col("ts") >= timestamp_lit(start - VELOCITY_WINDOW)
    lookback_df = txns.filter(in_lookback)
    older_counts = txns.filter(~in_lookback).groupBy("card_id").count()
    recent_features = engineer(lookback_df).filter(col("ts") >= timestamp_lit(start))
    joined_df = lookup_join(
        recent_features, older_counts, ["card_id"], "txn_id", "left", like=lookback_df
    )
    lifetime_count = col("txns_prior_lifetime") + coalesce("count", lit(0))
    return joined_df.withColumn("txns_prior_lifetime", lifetime_count).select(
        *FEATURE_TABLE_COLUMNS
    )


def with_whole_second_velocity(txns: DataFrame) -> DataFrame:
    """Add velocity features computed from timestamps truncated to whole seconds."""
    return with_velocity(txns, time=period_start("ts", timedelta(seconds=1)))


def apply_risk_rules(txns: DataFrame) -> DataFrame:
    """Flag high amounts, night-time transactions and high-activity cards, and sum their points into a risk score."""
    (threshold,) = exact_quantiles(txns, ["amount"], [HIGH_AMOUNT_QUANTILE]).get(
        ("amount",), [None]
    )
    amount_threshold = lit(threshold).cast("double")
    row_flags_df = txns.select(
        "txn_id",
        "card_id",
        "ts",
        coalesce(finite("amount") > amount_threshold, lit(False)).alias("high_amount"),
        (~hour("ts").between(*DAYTIME_HOURS)).alias("at_night"),
    )
    flagged_df = with_row_index(
        row_flags_df, "_earlier", "ts", "txn_id", keys=["card_id"]
    ).withColumn("busy_card", col("_earlier") > BUSY_CARD_PAYMENTS)
    score = sum(col(rule).cast("int") * points for rule, points in RULE_POINTS.items())
    return flagged_df.select(
        "txn_id",
        amount_threshold.alias("amount_cut"),
        *RULE_POINTS,
        score.alias("risk_signal")
    )
