"""Jobs that split, balance and standardise the labelled transactions for training."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.preprocessing import Preprocessor
from tillwatch.operators import splits
from tillwatch.operators.balancing import Balancer
from tillwatch.operators.features import engineer
from tillwatch.operators.joins import union_with_tag
from tillwatch.operators.ordering import with_row_index
from tillwatch.operators.splits import Folds, TemporalSplit
from tillwatch.operators.synthetic import generate_synthetic_frauds
from tillwatch.plans.inputs import model_matrix, split_features
from tillwatch.policy import FEATURES, SEED, TRAIN_SHARE
from tillwatch.session import map_concurrently
from tillwatch.sources.store import Outputs
from tillwatch.sources.tables import read_table
from tillwatch.sources.transactions import read_ledger
from tillwatch.sources.workspace import materialise

SPLIT_SCHEMES = {"event_time": "ts", "arrival": "arrived_at"}

_FOLD_COLUMNS = ("fold", "txn_id", "fold_role", "is_fraud")


def temporal_split(
    spark: SparkSession, data_dir: str, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Index the labelled rows chronologically and split them into train (fit and valid) and test."""
    indexed_df = splits.indexed_split(read_ledger(spark, data_dir), train_share)
    return indexed_df.select("txn_id", "row_index", "split", "stage")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise train/test splits by event time and by arrival time. The latter can overlap in event time."""
    txns = splits.filter_labelled(read_table(spark, data_dir, "txns"))

    def summarise_split(time_col: str) -> DataFrame:
        split_col = splits.split_name(TemporalSplit.of(txns, time=time_col).is_train)
        return splits.describe_split(txns.withColumn("split", split_col))

    summaries = map_concurrently(spark, summarise_split, SPLIT_SCHEMES.values())
    return union_with_tag(dict(zip(SPLIT_SCHEMES, summaries, strict=True)), "scheme")


def random_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled rows at random. A row's assignment is stable when other rows are added or removed."""
    return splits.hashed_split(read_ledger(spark, data_dir), train_share, seed).select(
        "txn_id", "is_fraud", "split"
    )


def walk_forward_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Assign the labelled rows to expanding-window folds in which validation always follows training."""
    return _ledger_walk_forward(spark, data_dir, n_folds).rows.select(*_FOLD_COLUMNS)


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Randomly assign the labelled rows to equal-sized folds, stratified by class."""
    shuffled_df = splits.shuffle_within_class(read_ledger(spark, data_dir), seed)
    return shuffled_df.select(
        "txn_id", "is_fraud", splits.round_robin_fold(n_folds).alias("fold")
    )


def class_weights(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Compute the weights that offset class imbalance from each walk-forward fold's training rows."""
    return Balancer.of(_ledger_walk_forward(spark, data_dir, n_folds)).weight_table()


def oversample_train_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Compute the number of copies of each row needed to balance its training fold. Validation rows get one copy."""
    folds = _ledger_walk_forward(spark, data_dir, n_folds)
    return folds.rows.select(
        *_FOLD_COLUMNS, Balancer.of(folds).copies(seed).alias("copies")
    )


def undersample_train_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Flag the rows kept after undersampling each training fold's majority class. All validation rows are kept."""
    folds = _ledger_walk_forward(spark, data_dir, n_folds)
    return folds.rows.select(
        *_FOLD_COLUMNS, Balancer.of(folds).kept(seed).alias("kept")
    )


def synthetic_minority_rows(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate synthetic frauds with SMOTE to balance the standardised train rows."""
    matrix = model_matrix(spark, data_dir)
    return generate_synthetic_frauds(matrix.train, matrix.inputs, seed=seed)


def earliest_train_rows(
    spark: SparkSession, data_dir: str, max_rows: int = 15_000
) -> DataFrame:
    """Return the earliest train rows and their features, as a small dataset for quick tuning.

    Features never depend on later rows, so they are computed only up to the last selected row.
    """
    txns = read_ledger(spark, data_dir)
    _, (is_early,) = splits.earliest_row_predicates(
        txns, lambda n: [min(max_rows, splits.share_of(n, TRAIN_SHARE))]
    )
    features_df = materialise(splits.filter_labelled(engineer(txns.filter(is_early))))
    indexed_df = with_row_index(features_df, "row_index", "ts", "txn_id")
    return indexed_df.select("txn_id", "row_index", "ts", "is_fraud", *FEATURES)


def fit_preprocessor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit median imputation and standard scaling on the train rows, and write the parameters to `preprocessor`."""
    features_df, split = split_features(spark, data_dir)
    preprocessor = Preprocessor.fit(split.train(features_df))
    return (
        Outputs.at(spark, out_dir, "fit_preprocessor")
        .table("preprocessor")
        .replace(preprocessor.to_frame(spark))
    )


def standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale the train and test rows using parameters fitted on the train rows."""
    features_df, split = split_features(spark, data_dir)
    preprocessor = Preprocessor.fit(split.train(features_df))
    split_col = splits.split_name(split.is_train).alias("split")
    return preprocessor.transform(splits.filter_labelled(features_df)).select(
        "txn_id", split_col, "is_fraud", *preprocessor.outputs
    )


def _ledger_walk_forward(spark: SparkSession, data_dir: str, n_folds: int) -> Folds:
    return splits.walk_forward(read_ledger(spark, data_dir), n_folds)
