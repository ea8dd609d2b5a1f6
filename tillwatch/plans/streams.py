"""Streaming jobs that process all available input, stop, and return their main output table.

With `landing_dir`, a job reads the files added to `<landing_dir>/<table name>/` since its last run with
the same `out_dir`. Without it, the job is backfilled from the stored tables in `data_dir`. To process a
landing directory continuously, instantiate the job's class and call its `start` method.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.registry import scorer_in_service
from tillwatch.operators.drift import DriftBaseline
from tillwatch.operators.health import MAX_ERROR_RATE
from tillwatch.plans.inputs import split_features
from tillwatch.policy import MAX_LATENESS, REVIEW_THRESHOLD
from tillwatch.sources.store import Outputs
from tillwatch.sources.tables import read_table
from tillwatch.streaming.backfill import backfill, backfill_exports
from tillwatch.streaming.exports import ExportLoader
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.outcomes import OutcomeMatcher
from tillwatch.streaming.payments import PaymentScorer, VelocityTracker
from tillwatch.streaming.service import (
    HealthMonitor,
    RequestDriftMonitor,
    RequestScorer,
)


def stream_card_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest each card export exactly once as it arrives, and return a load summary per export."""
    job = ExportLoader(
        *_resolve_stream_locations(spark, out_dir, landing_dir, "stream_card_files")
    )
    return (
        _run_to_completion(job)
        if landing_dir
        else backfill_exports(job, read_table(spark, data_dir, "card_file"))
    )


def stream_velocity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    max_lateness: timedelta = MAX_LATENESS,
) -> DataFrame:
    """Incrementally update 24-hour card velocity, correcting it for out-of-order payments."""
    job = VelocityTracker(
        *_resolve_stream_locations(spark, out_dir, landing_dir, "stream_velocity"),
        max_lateness=max_lateness
    )
    return (
        _run_to_completion(job)
        if landing_dir
        else _backfill_from_tables(job, data_dir, "txns")
    )


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
    max_lateness: timedelta = MAX_LATENESS,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score each payment on arrival using point-in-time features. Decisions are never revised.

    With `registry_dir`, each payment is scored by the model release that was active when it arrived.
    """
    model = scorer_in_service(spark, data_dir, model_dir, registry_dir, "arrived_at")
    landing_path, output_store = _resolve_stream_locations(
        spark, out_dir, landing_dir, "stream_score_transactions"
    )
    job = PaymentScorer(
        landing_path, output_store, model, threshold, max_lateness=max_lateness
    )
    return (
        _run_to_completion(job)
        if landing_dir
        else _backfill_from_tables(job, data_dir, "txns")
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score each streamed request exactly once, even if it is late or delivered more than once.

    With `registry_dir`, each request is scored by the model release that was active when it was received.
    """
    model = scorer_in_service(spark, data_dir, model_dir, registry_dir, "received_at")
    job = RequestScorer(
        *_resolve_stream_locations(
            spark, out_dir, landing_dir, "stream_score_requests"
        ),
        model,
        threshold
    )
    return (
        _run_to_completion(job)
        if landing_dir
        else _backfill_from_tables(job, data_dir, "score_requests")
    )


def stream_input_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Monitor live requests for drift from the training set, per day and feature.

    The first run writes the `baseline` table. Later runs reuse it because the stream's counts depend on its bins.
    """
    landing_path, output_store = _resolve_stream_locations(
        spark, out_dir, landing_dir, "stream_input_drift"
    )
    baseline_table = output_store.table("baseline")
    if not baseline_table.exists():
        features, split = split_features(spark, data_dir)
        baseline_table.replace(DriftBaseline.fit(split.train(features)).to_frame(spark))
    job = RequestDriftMonitor(
        landing_path, output_store, DriftBaseline.from_frame(baseline_table.read())
    )
    return (
        _run_to_completion(job)
        if landing_dir
        else _backfill_from_tables(job, data_dir, "score_requests")
    )


def stream_feedback_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Join the prediction and label feedback streams, keeping the latest outcome for each prediction."""
    job = OutcomeMatcher(
        *_resolve_stream_locations(spark, out_dir, landing_dir, "stream_feedback_join"),
        threshold
    )
    return (
        _run_to_completion(job)
        if landing_dir
        else _backfill_from_tables(job, data_dir, "prediction_log", "label_feedback")
    )


def stream_service_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    max_error_rate: float = MAX_ERROR_RATE,
) -> DataFrame:
    """Track request rate, latency and errors in five-minute windows, and alert on the error rate."""
    job = HealthMonitor(
        *_resolve_stream_locations(
            spark, out_dir, landing_dir, "stream_service_health"
        ),
        max_error_rate
    )
    return (
        _run_to_completion(job)
        if landing_dir
        else _backfill_from_tables(job, data_dir, "service_log")
    )


def _resolve_stream_locations(
    spark: SparkSession, out_dir: str | None, landing_dir: str | None, job_name: str
) -> tuple[str, Outputs]:
    output_store = Outputs.at(spark, out_dir, job_name)
    return landing_dir or output_store.under("landing").path, output_store


def _run_to_completion(job: StreamJob) -> DataFrame:
    job.catch_up()
    return job.result()


def _backfill_from_tables(
    job: StreamJob, data_dir: str, *table_names: str
) -> DataFrame:
    return backfill(
        job, {name: read_table(job.spark, data_dir, name) for name in table_names}
    )
