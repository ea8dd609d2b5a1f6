"""Jobs that explain and audit models: tree structure, Shapley values and metric inflation from data leakage."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    element_at,
    explode,
    lit,
    sequence,
    when,
)

from tillwatch.models.artefact import FraudModel
from tillwatch.models.boosting import BoostedTrees, TreeClassifier, TreeNode
from tillwatch.models.learning import Fit, PreparedFolds, fit_one
from tillwatch.models.logistic import LogisticLearner
from tillwatch.operators.balancing import count_classes
from tillwatch.operators.bulk_ranking import bulk_ranking_metrics
from tillwatch.operators.history import train_fraud_history
from tillwatch.operators.joins import lookup_join, union_with_tag
from tillwatch.operators.ordering import BlockedWindow
from tillwatch.operators.splits import (
    FIT,
    TRAIN,
    TemporalSplit,
    earliest_row_predicates,
    filter_labelled,
    share_of,
)
from tillwatch.plans.inputs import model_matrix, split_features
from tillwatch.policy import FEATURES, TRAIN_SHARE
from tillwatch.session import map_concurrently
from tillwatch.sources.records import create_small_df
from tillwatch.sources.store import Outputs
from tillwatch.sources.workspace import materialise

AUDITED_TREES = BoostedTrees(max_leaves=15, hold_out_latest=True)


class EvaluationSetup(NamedTuple):
    """An evaluation setup for the logistic model, with its PR-AUC and the ratio to the leak-free baseline."""

    setup: str
    flawed: bool
    n_fit: int
    n_test: int
    pr_auc: float | None
    inflation: float | None


def boosted_tree_nodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_depth: int = AUDITED_TREES.max_depth,
    learning_rate: float = AUDITED_TREES.learning_rate,
    max_rounds: int = AUDITED_TREES.max_rounds,
    l2_penalty: float = AUDITED_TREES.l2_penalty,
    max_leaves: int = AUDITED_TREES.max_leaves,
    patience: int = AUDITED_TREES.patience,
) -> DataFrame:
    """Train boosted trees and return every node of every round, with the holdout loss after that round.

    The latest 10% of the training rows are held out. Features are imputed but not scaled, so split thresholds
    are in the original units. Rounds up to the lowest loss are marked `kept` and saved as `model`.
    """
    learner = BoostedTrees(
        max_depth,
        learning_rate,
        max_rounds,
        l2_penalty,
        max_leaves,
        patience=patience,
        hold_out_latest=True,
    )
    return _audited_nodes(
        model_matrix(spark, data_dir),
        learner,
        Outputs.at(spark, out_dir, "boosted_tree_nodes"),
    )


def explain_tree_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the exact Shapley value of every feature for each test row's score, in log-odds.

    Loads the model from `model_dir` if given; otherwise trains and saves one as `boosted_tree_nodes` does. Writes
    the `explanations`, the model's `nodes`, and each feature's mean absolute contribution as `importances`.
    """
    outputs = Outputs.at(spark, out_dir, "explain_tree_scores")
    features, split = split_features(spark, data_dir)
    if model_dir is None:
        _audited_nodes(
            PreparedFolds.holdout(features, split.is_train), AUDITED_TREES, outputs
        )
    model = FraudModel.load(spark, model_dir or f"{outputs.path}/model")
    if not isinstance(model.classifier, TreeClassifier):
        raise ValueError(
            f"only boosted trees can be explained, not a model of the kind {model.kind}"
        )
    feature_names = [scaling.feature for scaling in model.preprocessor.scalings]
    outputs.table("nodes").replace(
        create_small_df(spark, model.classifier.nodes(feature_names), TreeNode)
    )

    explained = model.classifier.explain(
        model.classifier.score(model.preprocessor.transform(split.test(features)))
    )
    top_feature = element_at(
        lit(feature_names),
        array_position("contributions", array_max("contributions")).cast("int"),
    )
    explanations = outputs.table("explanations").replace(
        explained.select(
            "txn_id",
            "score",
            "base_value",
            "contributions",
            top_feature.alias("top_feature"),
        )
    )
    means = (
        avg(F.abs(col("contributions")[i])).alias(name)
        for i, name in enumerate(feature_names)
    )
    outputs.table("importances").replace(
        explanations.agg(*means).unpivot([], None, "feature", "mean_abs_contribution")
    )
    return explanations


def evaluation_flaw_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure how much three common forms of leakage inflate the logistic model's PR-AUC, and write the `log_odds`.

    `target_leak` target-encodes each card using all its labels, while `prior_encoding` uses only earlier training
    labels. `contaminated` also fits on the test rows, and `resampled_first` oversamples fraud before splitting.
    """
    outputs = Outputs.at(spark, out_dir, "evaluation_flaw_audit")
    features, split = split_features(spark, data_dir)
    labelled = filter_labelled(features)
    setups = {
        "honest": lambda: (labelled, split.is_train, ~split.is_train),
        "prior_encoding": lambda: (
            _with_prior_rate(labelled, split),
            split.is_train,
            ~split.is_train,
        ),
        "target_leak": lambda: (
            _with_leaked_rate(labelled),
            split.is_train,
            ~split.is_train,
        ),
        "contaminated": lambda: (labelled, lit(True), ~split.is_train),
        "resampled_first": lambda: (
            _oversample_then_split(labelled),
            col("trains"),
            ~col("trains"),
        ),
    }

    def fit_and_score(setup: str) -> tuple[int, DataFrame]:
        df, is_train, is_test = setups[setup]()
        data = PreparedFolds.holdout(
            df, is_train, [*FEATURES, *({"card_rate"} & set(df.columns))]
        )
        log_odds = fit_one(data, LogisticLearner()).log_odds.alias("log_odds")
        scaled = data.preprocessors[0].transform(df.filter(is_test))
        return data.balancer.counts[0].n, scaled.select("txn_id", "is_fraud", log_odds)

    train_sizes, scores = zip(
        *map_concurrently(spark, fit_and_score, setups), strict=True
    )
    stored = outputs.table("log_odds").replace(
        union_with_tag(dict(zip(setups, scores, strict=True)), "setup")
    )
    metrics = bulk_ranking_metrics(
        stored.selectExpr("setup", "is_fraud AS label", "log_odds AS score"), "setup"
    )
    results = dict.fromkeys(setups, (0, None)) | {
        row.setup: (row.n, row.pr_auc) for row in metrics.collect()
    }
    baseline = results["honest"][1]
    records = [
        EvaluationSetup(
            setup,
            setup not in ("honest", "prior_encoding"),
            n_fit,
            n_test,
            pr_auc,
            pr_auc and baseline and pr_auc / baseline,
        )
        for n_fit, (setup, (n_test, pr_auc)) in zip(
            train_sizes, results.items(), strict=True
        )
    ]
    return create_small_df(spark, records, EvaluationSetup)


def _audited_nodes(
    scaled: PreparedFolds, learner: BoostedTrees, outputs: Outputs
) -> DataFrame:
    data = scaled.unscaled()
    n_train = data.balancer.counts[0].require_both(TRAIN).n
    n_holdout = share_of(n_train, learner.holdout)
    if not n_holdout:
        raise ValueError(f"{n_train} train rows are too few to hold any out")
    _, (is_fit_row,) = earliest_row_predicates(data.train, lambda n: [n - n_holdout])
    count_classes(data.train.filter(is_fit_row), 1)[0].require_both(FIT)

    (result,) = learner.grow_all(data, [Fit(0, learner)])
    best_classifier = TreeClassifier(data.inputs, result.trees[: result.n_kept])
    FraudModel(data.preprocessors[0], best_classifier).save(
        outputs.spark, f"{outputs.path}/model"
    )
    nodes = create_small_df(
        outputs.spark,
        TreeClassifier(data.inputs, result.trees).nodes(FEATURES),
        TreeNode,
    )
    round_cols = {
        "holdout_loss": element_at(lit(result.losses), col("round")),
        "kept": col("round") <= result.n_kept,
    }
    return nodes.withColumns(round_cols)


def _with_prior_rate(df: DataFrame, split: TemporalSplit) -> DataFrame:
    rates = train_fraud_history(df, split).selectExpr(
        "txn_id", "prior_fraud_rate AS card_rate"
    )
    return materialise(df.join(rates, "txn_id"))


def _with_leaked_rate(df: DataFrame) -> DataFrame:
    rates = df.groupBy("card_id").agg(avg("is_fraud").alias("card_rate"))
    return materialise(lookup_join(df, rates, ["card_id"], "txn_id", "inner"))


def _oversample_then_split(df: DataFrame) -> DataFrame:
    """Oversample fraud rows until the classes are roughly balanced, then flag the earliest rows as `trains`."""
    counts = count_classes(df.withColumn("fold", lit(0)), 1)[0].require_both(TRAIN)
    factor = max(counts.legitimate // counts.fraud, 1)
    n_copies = when(col("is_fraud") == 1, factor).otherwise(1)
    with_offsets = BlockedWindow.plan(df, [], "ts", "txn_id").running(
        df, preceding={"_before": n_copies}
    )
    row_index = explode(sequence(col("_before"), col("_before") + n_copies - 1))
    is_train = col("_place") < share_of(
        counts.legitimate + factor * counts.fraud, TRAIN_SHARE
    )
    return materialise(
        with_offsets.withColumn("_place", row_index).select(
            *df.columns, is_train.alias("trains")
        )
    )
