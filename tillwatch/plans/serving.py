"""Jobs that batch-score requests and transactions, and report scoring service health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.functions.clock import EPOCH, timestamp_lit
from tillwatch.models.artefact import FraudModel, load_deployed_model
from tillwatch.models.learning import PreparedFolds
from tillwatch.models.logistic import LogisticLearner
from tillwatch.models.recalibration import Sigmoid
from tillwatch.models.registry import (
    Registry,
    scorer_in_service,
    select_with_release_columns,
)
from tillwatch.models.training import ModelComparison, features_and_split
from tillwatch.operators.features import engineer
from tillwatch.operators.health import hourly_health
from tillwatch.operators.ranking import score_curve
from tillwatch.operators.thresholds import cheapest_threshold
from tillwatch.plans.inputs import split_features
from tillwatch.policy import MATURITY_LAG, REVIEW_THRESHOLD
from tillwatch.sources.requests import (
    parse_distinct_requests,
    get_rejected_requests,
    explode_request_problems,
    get_valid_requests,
)
from tillwatch.sources.store import Outputs
from tillwatch.sources.tables import read_table
from tillwatch.sources.transactions import read_ledger
from tillwatch.sources.workspace import materialise

SECOND_RELEASE_FROM = datetime(2026, 4, 1)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per schema violation in the scoring requests."""
    return explode_request_problems(
        parse_distinct_requests(read_table(spark, data_dir, "score_requests"))
    )


def batch_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Deduplicate requests, write scores for valid ones to `responses`, and write invalid ones to `quarantine`.

    Each request is scored by the release in `registry_dir` that was active when it was received. Without a
    registry, the model is loaded from `model_dir` if given, otherwise from the `saved_model` table.
    `threshold` overrides the release or policy threshold.
    """
    model = scorer_in_service(spark, data_dir, model_dir, registry_dir, "received_at")
    outputs = Outputs.at(spark, out_dir, "batch_score_requests")
    parsed_df = materialise(
        parse_distinct_requests(read_table(spark, data_dir, "score_requests"))
    )
    outputs.table("quarantine").replace(get_rejected_requests(parsed_df))
    decisions_df = model.decide(get_valid_requests(parsed_df), threshold)
    responses_df = select_with_release_columns(
        decisions_df, "request_id", "fraud_probability", "decision", "threshold"
    )
    return outputs.table("responses").replace(responses_df)


def serve_trained_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Train the candidate models, save the best, and score requests using only the saved artefact."""
    outputs = Outputs.at(spark, out_dir, "serve_trained_model")
    comparison = ModelComparison.run(*split_features(spark, data_dir), outputs)
    responses_df = batch_score_requests(
        spark, data_dir, outputs.path, comparison.save_winner(outputs), threshold
    )
    model_col = lit(comparison.winner.kind).alias("model")
    return responses_df.select(
        "request_id", model_col, "fraud_probability", "decision", "threshold"
    )


def serve_published_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
    threshold: float | None = None,
    second_from: datetime = SECOND_RELEASE_FROM,
) -> DataFrame:
    """Score each request with the model, calibration and threshold that were active when it was received.

    `registry_dir` points to a model registry, such as the one `retrain_and_gate` publishes to. If omitted, the
    job seeds its own `registry` with two releases: the `saved_model` table and, effective from `second_from`, a
    calibrated logistic model trained on the transactions that had arrived and had mature labels by then.
    """
    outputs = Outputs.at(spark, out_dir, "serve_published_release")
    registry = Registry(spark, registry_dir or f"{outputs.path}/registry")
    if registry_dir is None:
        n_published = len(registry.releases())
        if n_published < 1:
            initial_model_path = load_deployed_model(spark, data_dir).save(
                spark, f"{outputs.path}/model"
            )
            registry.publish(initial_model_path, REVIEW_THRESHOLD, since=EPOCH)
        if n_published < 2:
            _refit_and_publish(
                read_table(spark, data_dir, "txns"), second_from, registry, outputs
            )
    responses_df = batch_score_requests(
        spark, data_dir, outputs.path, threshold=threshold, registry_dir=registry.path
    )
    return responses_df.select(
        "request_id",
        "release_no",
        "raw_score",
        "fraud_probability",
        "threshold",
        "decision",
    )


def score_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score the raw ledger and write `decisions`, using the same model and scoring logic as for requests."""
    model = scorer_in_service(spark, data_dir, model_dir, registry_dir, "ts")
    decisions_df = model.decide(engineer(read_ledger(spark, data_dir)), threshold)
    table = Outputs.at(spark, out_dir, "score_transactions").table("decisions")
    return table.replace(
        select_with_release_columns(
            decisions_df, "txn_id", "card_id", "ts", "fraud_probability", "decision"
        )
    )


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the scoring service's volume, errors and latency percentiles per endpoint and hour."""
    return hourly_health(read_table(spark, data_dir, "service_log").distinct())


def _refit_and_publish(
    txns_df: DataFrame, effective_from: datetime, registry: Registry, outputs: Outputs
) -> None:
    mature_df = txns_df.filter(
        (col("arrived_at") < timestamp_lit(effective_from))
        & (col("ts") <= timestamp_lit(effective_from - MATURITY_LAG))
    )
    features_df, split = features_and_split(mature_df)
    model = FraudModel.fit(
        PreparedFolds.holdout(features_df, split.is_train), LogisticLearner()
    )
    scored_df = materialise(
        model.score(split.test(features_df)).selectExpr("is_fraud AS label", "score")
    )
    calibrator = Sigmoid.fit(scored_df)
    operating_point = cheapest_threshold(
        score_curve(scored_df.withColumn("score", calibrator.of(col("score"))))
    ).first()
    registry.publish(
        model.save(outputs.spark, f"{outputs.path}/model"),
        operating_point.threshold,
        calibrator,
        effective_from,
    )
