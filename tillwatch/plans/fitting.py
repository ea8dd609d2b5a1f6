"""Jobs that fit a single model or anomaly detector on the training set."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tillwatch.models.anomaly import COMPONENTS, Autoencoder, Compressor, PcaDetector
from tillwatch.models.artefact import FraudModel
from tillwatch.models.bayesian import logistic_posterior
from tillwatch.models.boosting import BoostedTrees
from tillwatch.models.learning import PreparedFolds
from tillwatch.models.logistic import LogisticLearner
from tillwatch.operators.bulk_ranking import bulk_ranking_metrics
from tillwatch.operators.features import with_row_features, with_whole_second_velocity
from tillwatch.operators.joins import union_with_tag
from tillwatch.operators.ranking import pr_area, score_curve
from tillwatch.operators.splits import TRAIN, hashed_split
from tillwatch.operators.velocity import with_velocity
from tillwatch.plans.inputs import legitimate_train_rows, model_matrix
from tillwatch.policy import FEATURES, SEED
from tillwatch.session import run_concurrently
from tillwatch.sources.records import create_small_df
from tillwatch.sources.store import Outputs
from tillwatch.sources.transactions import read_ledger
from tillwatch.sources.workspace import materialise

TERMS = ("intercept", *FEATURES)

# Sanity check settings: the relative tolerance between the two velocity totals, and a small model's config.
TOTALS_TOLERANCE = 1e-5
QUICK_FEATURES = ("amount", "log_amount", "hour", "spend_prior", "count_prior")
QUICK_TREES = BoostedTrees(
    max_depth=3, learning_rate=0.1, max_rounds=8, balance="none", holdout=0.0
)


class CoefficientPosterior(NamedTuple):
    """Posterior mean and credible interval for one coefficient."""

    term: str
    n_train: int
    posterior_mean: float
    credible_lo: float
    credible_hi: float
    excludes_zero: bool


def logistic_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, penalty: float = 1.0
) -> DataFrame:
    """Fit a class-balanced logistic regression, save it with its preprocessing, and return its coefficients."""
    model = FraudModel.fit(model_matrix(spark, data_dir), LogisticLearner(penalty))
    model.save(spark, f"{Outputs.at(spark, out_dir, 'logistic_fit').path}/model")
    return create_small_df(
        spark,
        zip(TERMS, model.classifier.coefficients, strict=True),
        "term string, coefficient double",
    )


def boosted_tree_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit class-balanced boosted trees, save the model with its preprocessing, and score the test set."""
    data = model_matrix(spark, data_dir)
    model = FraudModel.fit(data, BoostedTrees(seed=seed))
    model.save(spark, f"{Outputs.at(spark, out_dir, 'boosted_tree_scores').path}/model")
    return model.score(data.folds.valid).select("txn_id", "is_fraud", "score")


def bayesian_logistic_intervals(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate each standardised feature's effect on the log-odds of fraud, with a 95% credible interval."""
    data = model_matrix(spark, data_dir)
    n_train = data.balancer.counts[0].require_both(TRAIN).n
    posterior = logistic_posterior(data.train, data.inputs, seed=seed)
    effects = [
        CoefficientPosterior(
            term, n_train, mean, low, high, excludes_zero=not low <= 0 <= high
        )
        for term, mean, low, high in zip(TERMS, *posterior, strict=True)
    ]
    return create_small_df(spark, effects, CoefficientPosterior)


def principal_components(
    spark: SparkSession, data_dir: str, n_components: int = COMPONENTS
) -> DataFrame:
    """Fit PCA on legitimate training rows and return each component's loadings and explained variance ratio."""
    data = model_matrix(spark, data_dir)
    pca = PcaDetector.fit(legitimate_train_rows(data), data.inputs, n_components)
    records = [
        (index + 1, feature, loading, pca.variance_shares[index])
        for index, component in enumerate(pca.components)
        for feature, loading in zip(FEATURES, component, strict=True)
    ]
    return create_small_df(
        spark,
        records,
        "component int, feature string, loading double, variance_share double",
    )


def pca_anomaly_scores(
    spark: SparkSession, data_dir: str, n_components: int = COMPONENTS
) -> DataFrame:
    """Score the test set by reconstruction error, using PCA fitted on legitimate training rows."""
    data = model_matrix(spark, data_dir)
    pca = PcaDetector.fit(legitimate_train_rows(data), data.inputs, n_components)
    return pca.score(data.valid).select("txn_id", "is_fraud", "anomaly_score")


def autoencoder_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    bottleneck: int = Compressor.bottleneck,
    batch_size: int = Compressor.batch_size,
) -> DataFrame:
    """Score the test set by reconstruction error, using an autoencoder fitted on legitimate training rows."""
    data = model_matrix(spark, data_dir)
    autoencoder = Autoencoder.fit(
        legitimate_train_rows(data), data.inputs, Compressor(bottleneck, batch_size)
    )
    return autoencoder.score(data.valid).select(
        "txn_id", "is_fraud", "reconstruction", "anomaly_score"
    )


def anomaly_detector_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefer_file: bool = False,
) -> DataFrame:
    """Compare both detectors' PR-AUC against a constant-score baseline, and write their scores to `test_scores`."""
    data = model_matrix(spark, data_dir, prefer_file)
    legitimate_df = legitimate_train_rows(data)
    pca = PcaDetector.fit(legitimate_df, data.inputs)
    detectors = {"pca": pca, "autoencoder": Autoencoder.fit(legitimate_df, data.inputs)}
    scored_df = union_with_tag(
        {name: detector.score(data.valid) for name, detector in detectors.items()},
        "detector",
    )
    table = Outputs.at(spark, out_dir, "anomaly_detector_report").table("test_scores")
    scores_df = table.replace(
        scored_df.select("detector", "txn_id", "is_fraud", "anomaly_score")
    ).drop("txn_id")
    baseline_df = data.valid.select(lit("baseline"), "is_fraud", lit(0.0))
    return bulk_ranking_metrics(
        scores_df.union(baseline_df).toDF("detector", "label", "score"), "detector"
    ).select(
        "detector",
        lit(data.balancer.counts[0].legitimate).cast("long").alias("n_fit"),
        col("n").alias("n_test"),
        (col("n_fraud") / col("n")).alias("test_fraud_rate"),
        "pr_auc",
        when(col("detector") == "pca", lit(pca.variance_shares)).alias(
            "explained_variance"
        ),
    )


def velocity_check_and_quick_model(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Reconcile whole-second and exact velocity totals, then evaluate a small model on the whole-second features."""
    txns_df = read_ledger(spark, data_dir)
    total_expr = coalesce(F.sum("count_prior"), lit(0))
    exact_total, features_df = run_concurrently(
        spark,
        lambda: with_velocity(txns_df).agg(total_expr).first()[0],
        lambda: materialise(with_row_features(with_whole_second_velocity(txns_df))),
    )
    seconds_total = features_df.agg(total_expr).first()[0]

    data = PreparedFolds.holdout(
        hashed_split(features_df, seed=seed), col("split") == TRAIN, QUICK_FEATURES
    )
    if data.balancer.counts[0].has_both:
        scored_df = FraudModel.fit(data, QUICK_TREES).score(data.folds.valid)
    else:
        scored_df = data.folds.valid.withColumn("score", lit(0.0))
    n_test = coalesce(F.sum(col("frauds") + col("legits")), lit(0))
    return score_curve(
        materialise(scored_df.selectExpr("is_fraud AS label", "score"))
    ).agg(
        lit(exact_total).cast("long").alias("exact_total"),
        lit(seconds_total).cast("long").alias("seconds_total"),
        lit(abs(exact_total - seconds_total) <= TOTALS_TOLERANCE * exact_total).alias(
            "totals_match"
        ),
        (n_test + sum(data.balancer.counts[0])).alias("n_labelled"),
        n_test.alias("n_test"),
        try_divide(F.sum("frauds"), n_test).alias("test_fraud_rate"),
        pr_area("trapezoid").alias("pr_auc"),
    )
