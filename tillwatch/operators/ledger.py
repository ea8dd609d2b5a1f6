"""Upsert a change feed of new and corrected transactions into the ledger and its feature table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    struct,
    when,
)

from tillwatch.functions.clock import timestamp_lit
from tillwatch.operators.features import FEATURE_TABLE_COLUMNS, engineer
from tillwatch.operators.joins import latest_per_key, lookup_join
from tillwatch.policy import VELOCITY_WINDOW
from tillwatch.sources.workspace import materialise

REQUIRED_FIELDS = ("txn_id", "card_id", "ts")
PAYMENT_COLUMNS = ("txn_id", "card_id", "ts", "amount", "is_fraud")
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def rejected_deliveries(feed: DataFrame) -> DataFrame:
    """Return the distinct deliveries that are missing a required field, with a rejection reason."""
    missing_fields = concat_ws(
        ", ", *(when(col(name).isNull(), name) for name in REQUIRED_FIELDS)
    )
    return (
        feed.filter(missing_fields != "")
        .distinct()
        .withColumn("reason", concat(lit("missing "), missing_fields))
    )


def latest_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each transaction, in the ledger schema."""
    valid_df = feed.dropna(subset=REQUIRED_FIELDS)
    return latest_per_key(valid_df, ["txn_id"], ["arrived_at", "delivery_id"]).drop(
        "delivery_id"
    )


def merge_ledger(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ledger with the deduplicated `updates` upserted and each row tagged with its `merge_action`."""
    existing_ids = ledger.select("txn_id", lit(True).alias("_known"))
    upserts_df = updates.join(existing_ids, "txn_id", "left").withColumn(
        "merge_action", _merge_action(col("_known"))
    )
    unchanged_df = ledger.join(updates, "txn_id", "left_anti").withColumn(
        "merge_action", lit(KEPT)
    )
    return unchanged_df.unionByName(upserts_df.drop("_known"))


def feature_changes(features: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into a stored feature table so that it reflects the deduplicated `updates`.

    A change only affects later rows of the transaction's new card and its previous card. Each affected
    card is recomputed from one velocity window before its earliest change; its older rows are only
    counted, for the lifetime feature. Other cards are not recomputed.
    """
    incoming_df = updates.select(*PAYMENT_COLUMNS)
    existing_df = features.select(*PAYMENT_COLUMNS)
    affected_txns = incoming_df.union(
        existing_df.join(incoming_df, "txn_id", "left_semi")
    )
    affected_cards = materialise(
        affected_txns.groupBy("card_id").agg(F.min("ts").alias("_since"))
    )
    earliest_ts = affected_cards.agg(F.min("_since")).first()[0]
    if earliest_ts is None:
        return features.limit(0).select(
            "txn_id", lit(UPDATED).alias("merge_action"), *FEATURE_TABLE_COLUMNS[1:]
        )

    in_lookback = col("ts") >= col("_since") - lit(VELOCITY_WINDOW)
    card_txns = lookup_join(existing_df, affected_cards, ["card_id"], "txn_id", "inner")
    older_counts = (
        card_txns.filter(~in_lookback)
        .groupBy("card_id")
        .agg(count("*").alias("_older"))
    )
    lookback_df = (
        card_txns.filter(in_lookback)
        .join(incoming_df, "txn_id", "left_anti")
        .select(*PAYMENT_COLUMNS)
    )

    recent_features = materialise(engineer(materialise(lookback_df.union(incoming_df))))
    recomputed_df = (
        lookup_join(
            recent_features,
            affected_cards.join(older_counts, "card_id", "left"),
            ["card_id"],
            "txn_id",
            "inner",
        )
        .filter(col("ts") >= col("_since"))
        .withColumn(
            "txns_prior_lifetime",
            col("txns_prior_lifetime") + coalesce("_older", lit(0)),
        )
    )
    payload = struct(*FEATURE_TABLE_COLUMNS[1:])
    previous_df = features.filter(col("ts") >= timestamp_lit(earliest_ts)).select(
        "txn_id", payload.alias("_before")
    )
    diff_df = recomputed_df.join(previous_df, "txn_id", "left").filter(
        ~payload.eqNullSafe(col("_before"))
    )
    return diff_df.select(
        "txn_id",
        _merge_action(col("_before")).alias("merge_action"),
        *FEATURE_TABLE_COLUMNS[1:]
    )


def _merge_action(previous: Column) -> Column:
    return when(previous.isNull(), INSERTED).otherwise(UPDATED)
