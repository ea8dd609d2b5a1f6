"""Jobs that build, refresh and audit features."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.functions.clock import to_calendar_date
from tillwatch.operators.arrivals import arrival_skew
from tillwatch.operators.audits import (
    LEAKY_CONTROLS,
    audit_look_ahead,
    compare_columns,
    compare_features,
    with_leaky_controls,
)
from tillwatch.operators.features import (
    engineer,
    apply_risk_rules,
    with_whole_second_velocity,
)
from tillwatch.operators.history import reported_fraud_history, train_fraud_history
from tillwatch.operators.joins import union_with_tag
from tillwatch.operators.ledger import feature_changes, latest_valid_deliveries
from tillwatch.operators.splits import TemporalSplit
from tillwatch.operators.velocity import TrailingSum, with_velocity
from tillwatch.policy import VELOCITY_WINDOW
from tillwatch.session import run_concurrently
from tillwatch.sources.store import Outputs, Table
from tillwatch.sources.tables import conform_to_schema, read_table, table_path
from tillwatch.sources.transactions import read_card_file, read_ledger
from tillwatch.sources.workspace import materialise

FEATURE_TABLE_SQL = files(__package__).joinpath("feature_table.sql").read_text()

WINDOWS = {"1h": timedelta(hours=1), "7d": timedelta(days=7), "30d": timedelta(days=30)}
AUDIT_CUTS = (datetime(2026, 2, 1), datetime(2026, 3, 1), datetime(2026, 4, 1))
VELOCITY_FEATURES = ("spend_prior", "count_prior")


def point_in_time_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the six model features for every transaction and write them to `features`, partitioned by day."""
    table = _feature_table(Outputs.at(spark, out_dir, "point_in_time_features"))
    return table.replace(_with_day(engineer(read_ledger(spark, data_dir)))).drop("day")


def refresh_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert changes from the transaction feed into the `features` table and return the inserted or updated rows.

    The table is first built from the ledger if it does not exist in `out_dir`.
    """
    table = _feature_table(Outputs.at(spark, out_dir, "refresh_features"))
    existing = (
        table.read()
        if table.exists()
        else table.replace(_with_day(engineer(read_ledger(spark, data_dir))))
    )
    latest_records = materialise(
        latest_valid_deliveries(read_table(spark, data_dir, "txn_feed"))
    )
    changes = materialise(feature_changes(existing, latest_records))
    table.add(_with_day(changes.drop("merge_action")))
    return changes


def sql_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ledger as the temp view `txns` and run the label-free feature SQL on it."""
    _read_payments(spark, data_dir).createOrReplaceTempView("txns")
    return spark.sql(FEATURE_TABLE_SQL)


def card_file_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model features for the card exports. They have no card ID, so velocity is computed over all rows."""
    return engineer(read_card_file(spark, data_dir)).drop("card_id")


def velocity_windows(
    spark: SparkSession,
    data_dir: str,
    windows: Mapping[str, timedelta] = WINDOWS,
    key: str = "card_id",
    time: str = "ts",
    amount: str = "amount",
) -> DataFrame:
    """Sum and count each card's prior transactions over several trailing windows in one shuffle."""
    return with_velocity(
        _read_payments(spark, data_dir, key, time, amount), windows
    ).drop("card_id", "ts", "amount")


def rule_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rule-based risk score, with points for a large amount, a night-time hour and high card activity."""
    return apply_risk_rules(read_ledger(spark, data_dir))


def prior_fraud_rate(
    spark: SparkSession, data_dir: str, label_lag: timedelta = timedelta(0)
) -> DataFrame:
    """Target-encode each card with the fraud rate of its strictly earlier training rows.

    To model label maturity, a label is only used once `label_lag` has elapsed since its transaction.
    """
    txns = read_ledger(spark, data_dir)
    return train_fraud_history(txns, TemporalSplit.of(txns), label_lag)


def prior_reported_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each card using only the label feedback received as of each transaction."""
    return reported_fraud_history(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "label_feedback")
    )


def leakage_check(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = AUDIT_CUTS
) -> DataFrame:
    """Check for look-ahead leakage: appending later rows should change the two leaky controls but no history feature."""

    def build_features(txns: DataFrame) -> DataFrame:
        return with_leaky_controls(engineer(txns), txns)

    audited_cols = (*VELOCITY_FEATURES, "txns_prior_lifetime", *LEAKY_CONTROLS)
    return audit_look_ahead(
        read_ledger(spark, data_dir), build_features, audited_cols, cuts
    )


def feature_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three common, subtly incorrect velocity implementations with the reference implementation."""
    txns = read_ledger(spark, data_dir).drop("is_fraud")
    windows = dict.fromkeys(["prior", "closed"], VELOCITY_WINDOW)
    exact, whole_second = run_concurrently(
        spark,
        lambda: materialise(
            with_velocity(
                txns, windows, closed=["closed"], also={"all_rows": TrailingSum(lit(1))}
            )
        ),
        lambda: with_whole_second_velocity(txns),
    )

    def compare_variant(spend_col: str, count_col: str) -> DataFrame:
        return compare_columns(
            exact,
            {
                "spend_prior": ("spend_prior", spend_col),
                "count_prior": ("count_prior", count_col),
            },
        )

    reports = {
        "whole_seconds": compare_features(exact, whole_second, VELOCITY_FEATURES),
        "count_all_rows": compare_variant("spend_prior", "all_rows"),
        "includes_current": compare_variant("spend_closed", "count_closed"),
    }
    return union_with_tag(reports, "variant")


def late_arrival_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose training velocity includes late-arriving rows that were unavailable at serving time."""
    return arrival_skew(read_table(spark, data_dir, "txns"))


def _read_payments(
    spark: SparkSession,
    data_dir: str,
    key: str = "card_id",
    time: str = "ts",
    amount: str = "amount",
) -> DataFrame:
    """Read only the four columns needed for velocity, so that unlabelled ledgers are also supported."""
    txns = spark.read.parquet(table_path(data_dir, "txns"))
    schema = "txn_id bigint, card_id bigint, ts timestamp_ntz, amount double"
    return conform_to_schema(
        txns, schema, {key: "card_id", time: "ts", amount: "amount"}, source="txns"
    )


def _feature_table(outputs: Outputs) -> Table:
    return outputs.table("features", key=["txn_id"], partition_by=["day"])


def _with_day(features: DataFrame) -> DataFrame:
    return features.withColumn("day", to_calendar_date("ts"))
