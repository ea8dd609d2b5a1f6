"""Training pipeline: build features, split by time, fit, evaluate, choose a threshold, save and report."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tillwatch.models.artefact import FraudModel
from tillwatch.models.boosting import BoostedTrees
from tillwatch.models.learning import Learner, PreparedFolds
from tillwatch.models.logistic import LogisticLearner
from tillwatch.operators.balancing import ClassCounts
from tillwatch.operators.bootstrap import Bootstrap
from tillwatch.operators.features import engineer
from tillwatch.operators.joins import union_with_tag
from tillwatch.operators.ranking import curve_metrics, score_curve
from tillwatch.operators.runs import run_entries
from tillwatch.operators.splits import (
    TEST,
    TRAIN,
    TemporalSplit,
    describe_split,
    filter_labelled,
    split_name,
)
from tillwatch.operators.thresholds import cheapest_threshold
from tillwatch.policy import COSTS, FEATURES, Costs
from tillwatch.session import map_concurrently, run_concurrently
from tillwatch.sources.records import create_small_df
from tillwatch.sources.store import Outputs
from tillwatch.sources.workspace import materialise

LEARNERS = (LogisticLearner(), BoostedTrees())
BOOTSTRAP = Bootstrap(resamples=1000)
BASELINE = "baseline_always_negative"


class Evaluation(NamedTuple):
    """Test set metrics for one model. Only the chosen model has an operating point."""

    model: str
    n_train: int
    n_test: int
    test_fraud_rate: float
    pr_auc: float
    ci_lo: float | None = None
    ci_hi: float | None = None
    chosen: bool = False
    threshold: float | None = None
    precision: float | None = None
    recall: float | None = None
    cost: float | None = None


def features_and_split(txns_df: DataFrame) -> tuple[DataFrame, TemporalSplit]:
    """Return the features of stored transactions, materialised for reuse, and their temporal split.

    Input that already has all feature columns is returned unchanged.
    """
    if set(FEATURES) <= set(txns_df.columns):
        return txns_df, TemporalSplit.of(txns_df)
    features_df, split = run_concurrently(
        txns_df.sparkSession,
        lambda: materialise(engineer(txns_df)),
        lambda: TemporalSplit.of(txns_df),
    )
    return features_df, split


def audit_split(
    features_df: DataFrame, split: TemporalSplit
) -> tuple[ClassCounts, ClassCounts]:
    """Return the train and test class counts. Raises if a train row is later than a test row or either set lacks a class."""
    split_stats = describe_split(
        filter_labelled(features_df).withColumn("split", split_name(split.is_train))
    ).collect()
    if not all(row.in_order for row in split_stats):
        raise ValueError("a train row is later than a test row")
    counts = {
        row.split: ClassCounts(row.n_rows - row.n_fraud, row.n_fraud)
        for row in split_stats
    }
    train_counts, test_counts = (
        counts.get(name, ClassCounts(0, 0)).require_both(name) for name in (TRAIN, TEST)
    )
    return train_counts, test_counts


@dataclass(frozen=True)
class ModelComparison:
    """Models of different kinds, fitted and evaluated on the same temporal train/test split."""

    train: ClassCounts
    test: ClassCounts
    test_rows: DataFrame
    curve: DataFrame
    pr_auc: dict[str, float]
    winner: FraudModel

    @classmethod
    def run(
        cls,
        features_df: DataFrame,
        split: TemporalSplit,
        outputs: Outputs,
        learners: Sequence[Learner] = LEARNERS,
        scores_table: str = "test_scores",
    ) -> Self:
        """Fit the learners, write their test scores and select the best by PR-AUC. Ties go to the learner listed first."""
        spark = features_df.sparkSession
        (train_counts, test_counts), data = run_concurrently(
            spark,
            lambda: audit_split(features_df, split),
            lambda: PreparedFolds.holdout(features_df, split.is_train),
        )
        models = map_concurrently(
            spark, lambda learner: FraudModel.fit(data, learner), learners
        )
        if len({model.kind for model in models}) < len(models):
            raise ValueError(
                "the learners must be of different kinds; compare settings by cross-validation"
            )

        test_df = split.test(features_df)
        scored_df = union_with_tag(
            {model.kind: model.score(test_df) for model in models}, "model"
        )
        scores_df = outputs.table(scores_table).replace(
            scored_df.select("model", "txn_id", "is_fraud", "score")
        )
        curve_df = materialise(
            score_curve(scores_df.withColumnRenamed("is_fraud", "label"), ["model"])
        )
        pr_aucs = {
            row.model: row.pr_auc
            for row in curve_metrics(curve_df, ["model"]).collect()
        }
        best_model = max(models, key=lambda model: round(pr_aucs[model.kind], 12))
        return cls(
            train_counts,
            test_counts,
            test_df,
            curve_df,
            {model.kind: pr_aucs[model.kind] for model in models},
            best_model,
        )

    def operating_point(self, costs: Costs = COSTS) -> Row:
        """Return the best model's minimum-cost threshold on the test set, with its error counts, rates and cost."""
        return cheapest_threshold(
            self.curve.filter(col("model") == self.winner.kind), costs=costs
        ).first()

    def save_winner(self, outputs: Outputs) -> str:
        """Save the best model and verify that the reloaded artefact reproduces its test scores."""
        path = self.winner.save(outputs.spark, f"{outputs.path}/model")
        scores_df = FraudModel.load(outputs.spark, path).score(
            self.winner.score(self.test_rows, "_fitted"), "_reloaded"
        )
        if n_mismatches := scores_df.filter("NOT _fitted <=> _reloaded").count():
            raise RuntimeError(
                f"the model saved at {path} scores {n_mismatches} test rows differently"
            )
        return path

    def log_entries(
        self,
        run_id: str,
        source: str,
        artifacts: Mapping[str, str],
        extra_metrics: Mapping[str, float],
    ) -> DataFrame:
        """Return this comparison's parameters, metrics and artefacts as run log rows."""
        params = {"data_source": source, "n_train": self.train.n}
        metrics = {f"{kind}_pr_auc": pr_auc for kind, pr_auc in self.pr_auc.items()}
        return run_entries(
            self.curve.sparkSession,
            run_id,
            params,
            {**metrics, **extra_metrics},
            artifacts,
        )


@dataclass(frozen=True)
class TrainingRun:
    """Results of a completed training run."""

    source: str
    contest: ModelComparison
    intervals: dict[str, tuple[float, float]]
    operating_point: Row
    model_path: str
    report_path: str

    def summary(self) -> DataFrame:
        """Return one `Evaluation` row per fitted model, plus one for the always-negative baseline."""
        comparison = self.contest
        point = self.operating_point
        split_stats = (
            comparison.train.n,
            comparison.test.n,
            comparison.test.fraud_rate,
        )
        rows = {
            kind: Evaluation(kind, *split_stats, pr_auc, *self.intervals[kind])
            for kind, pr_auc in comparison.pr_auc.items()
        }
        rows[comparison.winner.kind] = rows[comparison.winner.kind]._replace(
            chosen=True,
            threshold=point.threshold,
            precision=point.precision,
            recall=point.recall,
            cost=point.cost,
        )
        rows[BASELINE] = Evaluation(
            BASELINE, *split_stats, pr_auc=comparison.test.fraud_rate
        )
        return create_small_df(comparison.curve.sparkSession, rows.values(), Evaluation)

    def log_entries(self, run_id: str, **extra_metrics: float) -> DataFrame:
        """Return this run's parameters, metrics and artefacts as run log rows."""
        artifacts = {"model": self.model_path, "report": self.report_path}
        return self.contest.log_entries(run_id, self.source, artifacts, extra_metrics)


def train(
    txns_df: DataFrame,
    source: str,
    outputs: Outputs,
    learners: Sequence[Learner] = LEARNERS,
    costs: Costs = COSTS,
) -> TrainingRun:
    """Train on stored transactions. Writes `test_scores`, `model`, `evaluation` and `report`."""
    comparison = ModelComparison.run(*features_and_split(txns_df), outputs, learners)
    interval_rows, point, model_path = run_concurrently(
        outputs.spark,
        lambda: BOOTSTRAP.interval(comparison.curve, ["model"]).collect(),
        lambda: comparison.operating_point(costs),
        lambda: comparison.save_winner(outputs),
    )
    intervals = {row.model: (row.ci_lo, row.ci_hi) for row in interval_rows}
    report_path = outputs.write_document(
        "report.md", _render_report(source, comparison, intervals, point, costs)
    )
    run = TrainingRun(source, comparison, intervals, point, model_path, report_path)
    outputs.table("evaluation").replace(run.summary())
    return run


def _render_report(
    source: str,
    comparison: ModelComparison,
    intervals: dict[str, tuple[float, float]],
    point: Row,
    costs: Costs,
) -> str:
    split_rows = "\n".join(
        f"| {name} | {counts.n} | {counts.fraud} | {counts.fraud_rate:.3%} |"
        for name, counts in ((TRAIN, comparison.train), (TEST, comparison.test))
    )
    model_rows = "\n".join(
        f"| {kind} | {pr_auc:.4f} | {intervals[kind][0]:.4f} to {intervals[kind][1]:.4f} |"
        for kind, pr_auc in comparison.pr_auc.items()
    )
    return f"""# Training run on the source `{source}`

## Rows

No train row is later than a test row.

| side | rows | frauds | fraud rate |
| --- | ---: | ---: | ---: |
{split_rows}

## Ranking quality on the test rows

Intervals cover {1 - BOOTSTRAP.alpha:.0%} of {BOOTSTRAP.resamples} resamples.

| model | PR-AUC | interval |
| --- | ---: | --- |
{model_rows}
| {BASELINE} | {comparison.test.fraud_rate:.4f} | |

## Operating point of `{comparison.winner.kind}`

A missed fraud costs {costs.missed_fraud:g} and a false block {costs.false_block:g}. Model and threshold were picked on
the test rows, so these figures are a little kinder than live traffic will be.

| threshold | precision | recall | missed frauds | false blocks | cost |
| ---: | ---: | ---: | ---: | ---: | ---: |
| {point.threshold:.4f} | {point.precision:.4f} | {point.recall:.4f} | {point.fn} | {point.fp} | {point.cost:.0f} |
"""
