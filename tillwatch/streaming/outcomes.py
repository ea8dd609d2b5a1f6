"""Match predictions with label feedback that may arrive weeks earlier or later."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    inline,
    sort_array,
    struct,
    when,
)

from tillwatch.functions.numbers import is_valid_label, is_probability
from tillwatch.functions.verdicts import outcome
from tillwatch.policy import REVIEW_THRESHOLD
from tillwatch.sources.store import Table
from tillwatch.streaming.job import StreamJob


@dataclass
class OutcomeMatcher(StreamJob):
    """Upserts the current outcome of the latest prediction per model and transaction into `outcomes`.

    A stream-stream join would match every retry with every label report and could not retract a match
    when a label is reversed. Instead, a stateful aggregation keeps each transaction's latest report and distinct
    predictions. A micro-batch updates only the transactions it contains, regardless of history size.
    """

    threshold: float = REVIEW_THRESHOLD

    @property
    def _outcomes(self) -> Table:
        return self.outputs.table("outcomes", key=["model_name", "txn_id"])

    def source(self) -> DataFrame:
        events_df = self.landed("prediction_log").unionByName(
            self.landed("label_feedback"), allowMissingColumns=True
        )
        report = when(
            is_valid_label("is_fraud"),
            struct("reported_at", "feedback_id", col("is_fraud").alias("label")),
        )
        prediction = when(
            is_probability("score"), struct("model_name", "scored_at", "score")
        )
        state_aggs = (
            F.max(report).alias("report"),
            sort_array(collect_set(prediction)).alias("predictions"),
        )
        return events_df.dropna(subset="txn_id").groupBy("txn_id").agg(*state_aggs)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def is_latest_for_model(prediction: Column, index: Column) -> Column:
            return ~prediction["model_name"].eqNullSafe(
                get("predictions", index + 1)["model_name"]
            )

        latest_predictions = inline(F.filter("predictions", is_latest_for_model))
        matched_df = batch_df.filter("report IS NOT NULL").select(
            "txn_id", "report.*", latest_predictions
        )
        outcome_col = outcome(col("score"), col("label"), self.threshold).alias(
            "outcome"
        )
        self._outcomes.add(
            matched_df.select(
                "model_name", "txn_id", "score", "label", "reported_at", outcome_col
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._outcomes.read()
