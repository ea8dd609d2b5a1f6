"""Input loaders shared across jobs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.models.learning import PreparedFolds
from tillwatch.models.training import features_and_split
from tillwatch.operators.features import FEATURE_TABLE_COLUMNS, engineer
from tillwatch.operators.labels import current_labels, label_predictions
from tillwatch.operators.ranking import valid_scores
from tillwatch.operators.splits import TemporalSplit
from tillwatch.policy import LABELS_AS_OF, MATURITY_LAG
from tillwatch.sources.store import Table
from tillwatch.sources.tables import read_table
from tillwatch.sources.transactions import (
    LEDGER,
    select_transaction_source,
    read_ledger,
)
from tillwatch.sources.workspace import materialise

HOLDOUT_MODELS = ("score_a", "score_b")

# Path of the table written by `point_in_time_features`. If set, model and drift jobs read it instead of recomputing.
FEATURE_TABLE_SETTING = "spark.tillwatch.featureTable"


def stored_features(spark: SparkSession) -> DataFrame | None:
    """Read the ledger's feature table, or return None if the session config does not set its path."""
    path = spark.conf.get(FEATURE_TABLE_SETTING, None)
    return (
        Table(spark, path, key=["txn_id"]).read().select(*FEATURE_TABLE_COLUMNS)
        if path
        else None
    )


def training_source(
    spark: SparkSession, data_dir: str, prefer_file: bool
) -> tuple[DataFrame, str]:
    """Like `select_transaction_source`, but use the stored feature table instead of the ledger if configured."""
    txns_df, source = select_transaction_source(spark, data_dir, prefer_file)
    return (stored_features(spark) or txns_df) if source == LEDGER else txns_df, source


def ledger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for the full ledger, read from the feature table or materialised once for reuse."""
    return stored_features(spark) or materialise(engineer(read_ledger(spark, data_dir)))


def split_features(
    spark: SparkSession, data_dir: str, prefer_file: bool = False
) -> tuple[DataFrame, TemporalSplit]:
    """Return the features and temporal split of the ledger, or of the card exports if preferred and present."""
    return features_and_split(training_source(spark, data_dir, prefer_file)[0])


def model_matrix(
    spark: SparkSession, data_dir: str, prefer_file: bool = False
) -> PreparedFolds:
    """Prepare the standardised training set, with the test set as the validation fold."""
    features_df, split = split_features(spark, data_dir, prefer_file)
    return PreparedFolds.holdout(features_df, split.is_train)


def legitimate_train_rows(data: PreparedFolds) -> DataFrame:
    """Return the non-fraud training rows used to fit the anomaly detectors."""
    return data.train.filter(col("is_fraud") == 0)


def holdout_scores(spark: SparkSession, data_dir: str, *models: str) -> DataFrame:
    """Return the given models' valid scores on the labelled test set."""
    return valid_scores(read_table(spark, data_dir, "holdout_scores"), "y", models)


def judged_predictions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = LABELS_AS_OF,
    maturity_lag: timedelta = MATURITY_LAG,
) -> DataFrame:
    """Join released models' logged predictions to their mature labels."""
    feedback_df, predictions_df, releases_df = (
        read_table(spark, data_dir, name)
        for name in ("label_feedback", "prediction_log", "model_releases")
    )
    labels_df = current_labels(
        read_ledger(spark, data_dir), feedback_df, as_of, maturity_lag
    )
    return label_predictions(predictions_df, releases_df, labels_df)
