"""Streaming jobs for payment velocity and fraud scoring.

Recent card history is stored in an append-only table rather than per-card streaming state, which would
send all rows of a high-volume card to one task. Each micro-batch reads back only the time range and
cards that it affects, and runs the same skew-resistant operators as the batch jobs.
"""

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tillwatch.functions.clock import EPOCH, timestamp_lit, week_start
from tillwatch.models.artefact import FraudModel
from tillwatch.models.registry import Registry, select_with_release_columns
from tillwatch.operators.arrivals import is_too_late, with_known_velocity
from tillwatch.operators.features import with_row_features
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordering import BlockedWindow
from tillwatch.operators.velocity import TrailingSum, with_velocity
from tillwatch.policy import MAX_LATENESS, VELOCITY_WINDOW
from tillwatch.session import run_concurrently
from tillwatch.sources.store import Table
from tillwatch.sources.workspace import materialise
from tillwatch.streaming.job import StreamJob


class OutOfOrderError(RuntimeError):
    """Raised when a payment is ingested after a later-arriving payment on the same card has been scored."""


@dataclass
class PaymentStream(StreamJob):
    """Routes payments exceeding `max_lateness` to `too_late` and the rest to `accepted`, partitioned by week."""

    max_lateness: timedelta = field(default=MAX_LATENESS, kw_only=True)

    def source(self) -> DataFrame:
        return self.landed("txns")

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the micro-batch and return its accepted rows, flagged `is_new`, with the relevant history.

        The history covers previously accepted rows within one velocity window of the new rows' time range.
        """
        is_late = is_too_late(self.max_lateness)
        accepted_table = self.outputs.table("accepted", partition_by=["week"])
        new_df = batch_df.filter(~is_late).withColumn("week", week_start("ts"))
        ts_bounds, *_ = run_concurrently(
            self.spark,
            lambda: new_df.agg(F.min("ts"), F.max("ts")).first(),
            lambda: accepted_table.add(new_df, batch_id),
            lambda: self.outputs.table("too_late").add(
                batch_df.filter(is_late), batch_id
            ),
        )
        start_ts, end_ts = (timestamp_lit(bound or EPOCH) for bound in ts_bounds)
        start_ts = start_ts - lit(VELOCITY_WINDOW)
        end_ts = end_ts + lit(VELOCITY_WINDOW)
        in_range = col("week").between(week_start(start_ts), week_start(end_ts)) & col(
            "ts"
        ).between(start_ts, end_ts)
        history_df = accepted_table.read_before(batch_id, like=new_df).filter(in_range)
        return (
            history_df.withColumn("is_new", lit(False))
            .union(new_df.withColumn("is_new", lit(True)))
            .drop("week")
        )


class VelocityTracker(PaymentStream):
    """Upserts velocity features into `velocity`, recomputing rows whose window contains an out-of-order payment."""

    @property
    def _velocity(self) -> Table:
        return self.outputs.table("velocity", key=["txn_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = self.admit(batch_df, batch_id)
        affected_cards_df = payments_df.filter("is_new").select("card_id").distinct()
        card_payments_df = materialise(
            lookup_join(
                payments_df, affected_cards_df, ["card_id"], "txn_id", "left_semi"
            )
        )
        velocity_df = with_velocity(
            card_payments_df,
            also={"new_in_window": TrailingSum(col("is_new").cast("int"))},
        )
        changed_df = velocity_df.filter("is_new OR new_in_window > 0")
        self._velocity.add(
            changed_df.select("txn_id", "card_id", "ts", "spend_prior", "count_prior"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._velocity.read()


@dataclass
class PaymentScorer(PaymentStream):
    """Appends one final decision per payment to `decisions`, using only the payments that arrived before it.

    `card_counts` stores each card's lifetime payment count and latest arrival. A micro-batch with an earlier
    arrival would invalidate stored decisions, so it fails the stream with `OutOfOrderError`.
    """

    model: FraudModel | Registry
    threshold: float | None = None

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = self.admit(batch_df, batch_id)
        is_new = col("is_new")
        card_counts_table = self.outputs.table("card_counts", key=["card_id"])
        arrival_key = struct("arrived_at", "txn_id")
        batch_stats_df = (
            payments_df.filter(is_new)
            .groupBy("card_id")
            .agg(
                count("*").alias("n"),
                F.min(arrival_key).alias("first"),
                F.max(arrival_key).alias("last"),
            )
        )
        previous_stats_df = card_counts_table.read_before(
            batch_id, like=batch_stats_df.drop("first")
        ).toDF("card_id", "n_before", "decided")
        card_stats_df = materialise(
            batch_stats_df.join(previous_stats_df, "card_id", "left").fillna(
                0, "n_before"
            )
        )
        if (
            out_of_order := card_stats_df.filter("first <= decided")
            .select("first.*")
            .first()
        ):
            raise OutOfOrderError(
                f"payment {out_of_order.txn_id} arrived at {out_of_order.arrived_at}, before one already decided"
            )
        card_payments_df = materialise(
            lookup_join(
                payments_df,
                card_stats_df.select("card_id", "n_before"),
                ["card_id"],
                "txn_id",
                "inner",
            )
        )

        arrival_window, velocity_df = run_concurrently(
            self.spark,
            lambda: BlockedWindow.plan(
                card_payments_df.filter(is_new), ["card_id"], "arrived_at", "txn_id"
            ),
            lambda: with_known_velocity(card_payments_df, is_new),
        )
        running_counts_df = arrival_window.running(
            velocity_df, preceding={"n_ahead": lit(1)}
        )
        features_df = with_row_features(
            running_counts_df.withColumn(
                "txns_prior_lifetime", expr("n_before + n_ahead")
            )
        )
        output_columns = (
            "txn_id",
            "spend_prior",
            "count_prior",
            "txns_prior_lifetime",
            "fraud_probability",
            "decision",
        )
        decisions_df = select_with_release_columns(
            self.model.decide(features_df, self.threshold), *output_columns
        )
        self.outputs.table("decisions").add(decisions_df, batch_id)
        card_counts_table.add(
            card_stats_df.selectExpr("card_id", "n_before + n AS n", "last"), batch_id
        )

    def result(self) -> DataFrame:
        return self.outputs.table("decisions").read()
