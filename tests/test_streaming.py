"""Tests that streaming results match batch results across micro-batches, duplicates, late data and failures."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import SAVED_MODEL, make_card_line, make_request_body
from tests.support import (
    assert_same_rows,
    at,
    in_background,
    run_sql,
    create_table_df,
    write_table,
)
from tests.test_jobs_match_sql import SQL_BY_JOB
from tillwatch.models.artefact import FraudModel
from tillwatch.plans import streams
from tillwatch.sources import store
from tillwatch.sources.store import Outputs
from tillwatch.sources.tables import SCHEMAS, read_table
from tillwatch.streaming.backfill import backfill
from tillwatch.streaming.exports import ExportLoader
from tillwatch.streaming.outcomes import OutcomeMatcher
from tillwatch.streaming.payments import PaymentScorer, VelocityTracker
from tillwatch.streaming.service import HealthMonitor, RequestScorer

# Two deliveries for one card. Payment 3 arrives out of order; payment 4 misses the lateness limit by a microsecond.
ON_TIME_TXNS = [
    (1, 7, at(hours=1), 1.0, 0, at(hours=1)),
    (2, 7, at(hours=3), 2.0, 0, at(hours=3)),
]
LATE_TXNS = [
    (3, 7, at(hours=2), 4.0, 0, at(hours=50)),
    (4, 7, at(hours=2), 8.0, 0, at(hours=50, microseconds=1)),
    (5, 7, at(hours=25), 16.0, 0, at(hours=51)),
]


@pytest.fixture
def folders(spark, tmp_path):
    return str(tmp_path / "landing"), Outputs(spark, str(tmp_path / "out"))


@pytest.fixture(scope="module")
def model(spark):
    return FraudModel.from_terms(create_table_df(spark, "saved_model", SAVED_MODEL))


def write_landing_file(job, table_name, file_name, records):
    write_table(f"{job.landing}/{table_name}", table_name, records, file_name=file_name)


def catch_up_with_batch_replay(job):
    """Fail once after a batch is written but before Spark commits it, so the batch is replayed on restart."""

    def process_then_fail(batch_df, batch_id):
        type(job).process(job, batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job.catch_up()
    del job.process
    job.catch_up()


def run_two_deliveries(job, table_name, first_records, second_records):
    write_landing_file(job, table_name, "first", first_records)
    job.catch_up()
    write_landing_file(job, table_name, "second", second_records)
    catch_up_with_batch_replay(job)
    return job.result()


def test_velocity_is_corrected_for_out_of_order_payment(folders):
    job = VelocityTracker(*folders)
    velocity_df = run_two_deliveries(job, "txns", ON_TIME_TXNS, LATE_TXNS).select(
        "txn_id", "spend_prior"
    )
    assert sorted(velocity_df.collect()) == [(1, 0), (2, 5), (3, 1), (5, 7)]
    assert job.outputs.table("too_late").read().select("txn_id").collect() == [(4,)]


@pytest.mark.parametrize("parts_per_tier", [2, 8])
def test_decisions_use_point_in_time_features_and_are_immutable(
    folders, model, monkeypatch, parts_per_tier
):
    monkeypatch.setattr(store, "PARTS_PER_TIER", parts_per_tier)
    job = PaymentScorer(*folders, model)
    write_landing_file(job, "txns", "earliest", ON_TIME_TXNS[:1])
    job.catch_up()
    decisions_df = run_two_deliveries(job, "txns", ON_TIME_TXNS[1:], LATE_TXNS)
    features_df = decisions_df.select("txn_id", "spend_prior", "txns_prior_lifetime")
    assert sorted(features_df.collect()) == [(1, 0, 0), (2, 1, 1), (3, 1, 2), (5, 7, 3)]


def test_rejects_batch_with_out_of_order_arrival_time(folders, model):
    job = PaymentScorer(*folders, model)
    write_landing_file(job, "txns", "first", ON_TIME_TXNS[1:])
    job.catch_up()
    write_landing_file(job, "txns", "second", ON_TIME_TXNS[:1])
    with pytest.raises(
        StreamingQueryException,
        match="payment 1 arrived at 2026-01-01 01:00:00, before",
    ):
        job.catch_up()


def test_backfill_with_one_file_per_batch_matches_sql(spark, tiny_dir, tmp_path):
    session = spark.newSession()
    for name, value in {
        "adaptive.coalescePartitions.enabled": False,
        "shuffle.partitions": 3,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    saved_model = FraudModel.from_terms(read_table(session, tiny_dir, "saved_model"))
    job = PaymentScorer(
        f"{tmp_path}/landing",
        Outputs(session, f"{tmp_path}/out"),
        saved_model,
        max_files_per_batch=1,
    )
    decisions_df = backfill(
        job, {"txns": read_table(session, tiny_dir, "txns")}, deliveries=1
    )
    assert len(list(tmp_path.glob("out/decisions/*"))) == 3
    assert_same_rows(
        decisions_df, run_sql(SQL_BY_JOB[streams.stream_score_transactions], tiny_dir)
    )


def test_late_and_duplicate_requests_are_scored_exactly_once(folders, model):
    job = RequestScorer(*folders, model, threshold=1.0)
    first_records = [(1, at(days=90), make_request_body()), (2, at(days=90), "{")]
    responses_df = run_two_deliveries(
        job,
        "score_requests",
        first_records,
        [*first_records, (3, at(), make_request_body())],
    )
    assert sorted(responses_df.select("request_id", "decision").collect()) == [
        (1, "approve"),
        (3, "approve"),
    ]
    assert job.outputs.table("quarantine").read().select(
        "request_id", "reason"
    ).collect() == [(2, "body: malformed")]


def test_late_call_updates_its_event_time_window(folders):
    first_records = [
        (1, at(minutes=4), "/predict", 200, 10.0),
        (2, at(days=9), None, None, None),
    ]
    health_df = run_two_deliveries(
        HealthMonitor(*folders),
        "service_log",
        first_records,
        [*first_records, (3, at(), "/x", 503, 30.0)],
    )
    periods_df = health_df.select("period_start", "n", "mean_latency_ms", "alert")
    assert sorted(periods_df.collect()) == [
        (at(), 2, 20.0, True),
        (at(days=9), 1, None, False),
    ]


def test_deduplicates_burst_of_retries(folders):
    job = HealthMonitor(*folders)
    write_landing_file(
        job,
        "service_log",
        "flood",
        [(max(i - 4000, 0), at(), "/predict", 200, 1.0) for i in range(4100)],
    )
    job.catch_up()
    assert job.result().first().n == 100


def test_watermark_bounds_deduplication_state(folders):
    job = HealthMonitor(*folders, forget_after=timedelta(days=2))
    calls = [(day, at(days=day), "/predict", 200, 1.0) for day in range(20)]
    for file_name, records in {"first": calls[:10], "second": calls[9:]}.items():
        write_landing_file(job, "service_log", file_name, records)
        query = job.start(availableNow=True)
        query.awaitTermination()
    (dedup_state,) = (
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName.startswith("dedupe")
    )
    assert dedup_state.numRowsTotal <= 5
    assert [row.n for row in job.result().collect()] == [1] * 20


def test_outcomes_use_latest_score_and_label_regardless_of_arrival_order(folders):
    job = OutcomeMatcher(*folders)
    write_landing_file(job, "prediction_log", "first", [(1, "m", at(days=2), 0.9)])
    write_landing_file(
        job, "label_feedback", "first", [(1, 1, at(days=5), 1), (2, 2, at(days=9), 1)]
    )
    job.catch_up()
    assert job.result().select("txn_id", "outcome").collect() == [(1, "caught")]
    write_landing_file(
        job,
        "prediction_log",
        "second",
        [(1, "m", at(days=1), 0.1), (2, "m", at(), 0.1)],
    )
    write_landing_file(
        job, "label_feedback", "second", [(3, 1, at(days=80), 0), (4, 2, at(days=3), 0)]
    )
    catch_up_with_batch_replay(job)
    assert sorted(job.result().select("txn_id", "outcome").collect()) == [
        (1, "false_block"),
        (2, "missed"),
    ]


def test_each_export_is_loaded_once_with_unique_ids(folders, tmp_path):
    job = ExportLoader(*folders, max_files_per_batch=1)
    export_dir = tmp_path / "landing" / "card_file"
    export_dir.mkdir(parents=True)
    # All lines, including the malformed ones, are synthetic test data.
    (export_dir / "a.csv").write_text(f"Time,V1\n{make_card_line()}\n\nbroken\n")
    (export_dir / "b.csv").write_text(
        f"{make_card_line(label='1')}\n{make_card_line(label='1')}\n"
    )
    catch_up_with_batch_replay(job)
    assert sorted(row[:6] for row in job.result().collect()) == [
        ("a.csv", 4, 1, 2, 1, 0),
        ("b.csv", 2, 2, 0, 0, 2),
    ]
    ids = job.outputs.table("transactions").read().select("txn_id").collect()
    assert len(ids) == len(set(ids)) == 3


def test_backfill_is_idempotent(spark, awkward_dir, out_dir):
    first_run_df = streams.stream_card_files(spark, awkward_dir, out_dir)
    assert_same_rows(
        streams.stream_card_files(spark, awkward_dir, out_dir), first_run_df
    )


STREAMED_TABLES = {
    streams.stream_score_transactions: ["txns"],
    streams.stream_velocity: ["txns"],
    streams.stream_card_files: ["card_file"],
    streams.stream_score_requests: ["score_requests"],
    streams.stream_input_drift: ["score_requests"],
    streams.stream_feedback_join: ["prediction_log", "label_feedback"],
    streams.stream_service_health: ["service_log"],
}


@pytest.fixture(scope="module")
def regrown(spark, tiny_dir, tmp_path_factory):
    """Run each stream on half its input, then on all of it, and yield the pending results by job.

    The first run uses every other row, except for payment scoring, which uses the first half by arrival time.
    """
    job_dirs = {job: tmp_path_factory.mktemp("half") for job in STREAMED_TABLES}

    def run_incrementally(job):
        for name in SCHEMAS:
            table = pq.read_table(f"{tiny_dir}/{name}.parquet")
            if name in STREAMED_TABLES[job]:
                needs_arrival_order = job is streams.stream_score_transactions
                table = (
                    table.sort_by("arrived_at")[: len(table) // 2]
                    if needs_arrival_order
                    else table[::2]
                )
            pq.write_table(table, job_dirs[job] / f"{name}.parquet")
        job(spark, str(job_dirs[job]), f"{job_dirs[job]}/out")
        return job(spark, tiny_dir, f"{job_dirs[job]}/out").toArrow()

    with in_background(STREAMED_TABLES, run_incrementally) as futures:
        yield futures


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_incremental_run_matches_full_run(regrown, tiny_dir, job):
    assert_same_rows(regrown[job].result(), run_sql(SQL_BY_JOB[job], tiny_dir))


def test_outcome_batch_updates_state_only_for_its_transactions(folders):
    job = OutcomeMatcher(*folders)
    write_landing_file(
        job, "prediction_log", "first", [(n, "m", at(), 0.9) for n in range(500)]
    )
    write_landing_file(job, "label_feedback", "first", [])
    job.catch_up()
    write_landing_file(job, "label_feedback", "second", [(1, 77, at(days=5), 1)])
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert (
        query.lastProgress.numInputRows,
        query.lastProgress.stateOperators[0].numRowsUpdated,
    ) == (1, 1)
    assert job.result().select("txn_id", "outcome").collect() == [(77, "caught")]


def test_drift_stream_on_landing_files_keeps_baseline_when_ledger_changes(
    spark, tmp_path, out_dir
):
    data_dir = str(tmp_path / "data")
    landing_dir = str(tmp_path / "landing")
    for run, price in enumerate([1.0, 1000.0]):
        write_table(
            data_dir,
            "txns",
            [(i, 7, at(hours=i), price * i, 0, at(hours=i)) for i in range(25)],
        )
        requests = [
            (20 * run + i, at(), make_request_body(amount=i)) for i in range(20)
        ]
        write_table(
            f"{landing_dir}/score_requests",
            "score_requests",
            requests,
            file_name=f"run{run}",
        )
        drift_df = streams.stream_input_drift(
            spark, data_dir, out_dir, landing_dir
        ).filter("feature = 'amount'")
        assert drift_df.select("n", "psi").collect() == [(20 * (run + 1), 0.0)]
