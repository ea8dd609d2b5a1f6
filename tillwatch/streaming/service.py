"""Streaming jobs for the scoring service: request scoring, feature drift monitoring and health monitoring."""

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros

from tillwatch.functions.clock import to_calendar_date, duration_to_micros, to_micros
from tillwatch.models.artefact import FraudModel
from tillwatch.models.registry import Registry, select_with_release_columns
from tillwatch.operators.drift import DriftBaseline
from tillwatch.operators.health import MAX_ERROR_RATE, period_health
from tillwatch.sources.requests import (
    parse_requests,
    get_rejected_requests,
    get_valid_requests,
)
from tillwatch.sources.store import Table
from tillwatch.sources.workspace import cached
from tillwatch.streaming.job import StreamJob


@dataclass
class ServiceStream(StreamJob):
    """Base class for streams that may contain late or duplicate rows.

    By default, late rows are always processed and deduplication state is kept indefinitely. `forget_after`
    sets a watermark that bounds the state, at the cost of dropping rows older than the watermark.
    """

    forget_after: timedelta | None = field(default=None, kw_only=True)

    def first_sightings(
        self, df: DataFrame, id_column: str, time_column: str
    ) -> DataFrame:
        """Deduplicate by `id_column` across micro-batches, within the watermark if one is set."""
        if self.forget_after is None:
            return df.dropDuplicates([id_column])
        return (
            df.withColumn("_instant", timestamp_micros(to_micros(time_column)))
            .withWatermark(
                "_instant", f"{duration_to_micros(self.forget_after)} microseconds"
            )
            .dropDuplicatesWithinWatermark([id_column])
            .drop("_instant")
        )

    def requests(self) -> DataFrame:
        """Return the stream of deduplicated, parsed scoring requests."""
        return parse_requests(
            self.first_sightings(
                self.landed("score_requests"), "request_id", "received_at"
            )
        )


@dataclass
class RequestScorer(ServiceStream):
    """Scores each valid request once, appending results to `responses` and invalid requests to `quarantine`."""

    model: FraudModel | Registry
    threshold: float | None = None

    def source(self) -> DataFrame:
        return self.requests()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scored_df = self.model.decide(get_valid_requests(batch_df), self.threshold)
            responses_df = select_with_release_columns(
                scored_df,
                "request_id",
                "received_at",
                "fraud_probability",
                "decision",
                "threshold",
            )
            self.outputs.table("responses").add(responses_df, batch_id)
            self.outputs.table("quarantine").add(
                get_rejected_requests(batch_df), batch_id
            )

    def result(self) -> DataFrame:
        return self.outputs.table("responses").read()


@dataclass
class RequestDriftMonitor(ServiceStream):
    """Keeps daily feature histograms as state and upserts their population stability index (PSI) into `drift`."""

    baseline: DriftBaseline

    @property
    def _drift(self) -> Table:
        return self.outputs.table("drift", key=["day", "feature"])

    def source(self) -> DataFrame:
        requests_df = get_valid_requests(self.requests())
        drift_df = self.baseline.compare(
            requests_df.withColumn("day", to_calendar_date("received_at")), ["day"]
        )
        return drift_df.select("day", "feature", "n", "psi", "verdict", "alert")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._drift.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._drift.read()


@dataclass
class HealthMonitor(ServiceStream):
    """Upserts request rate, error and latency metrics for each five-minute window into `health`."""

    max_error_rate: float = MAX_ERROR_RATE

    @property
    def _health(self) -> Table:
        return self.outputs.table("health", key=["period_start"])

    def source(self) -> DataFrame:
        calls_df = self.first_sightings(
            self.landed("service_log").drop("route"), "call_id", "called_at"
        )
        return period_health(calls_df, max_error_rate=self.max_error_rate)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._health.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._health.read()
