"""Neural network fraud classifier with early stopping on an out-of-time validation set."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tillwatch.functions.numbers import sigmoid
from tillwatch.models.learning import Fit, PreparedFolds, score_per_fold
from tillwatch.models.network import (
    TrainingConfig,
    EpochResult,
    Network,
    apply_networks,
)
from tillwatch.operators.balancing import Balancer, count_classes
from tillwatch.operators.bulk_ranking import bulk_ranking_metrics
from tillwatch.operators.splits import FIT, VALID, Folds, TemporalSplit
from tillwatch.policy import FIT_SHARE, SEED
from tillwatch.session import map_concurrently
from tillwatch.sources.workspace import materialise


@dataclass(frozen=True)
class NeuralClassifier:
    """A fitted network whose single output is the log-odds of fraud."""

    kind: ClassVar[str] = "mlp"
    inputs: Sequence[str]
    network: Network

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "score", sigmoid(apply_networks([self.network], self.inputs)[0])
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        return {"inputs": self.inputs, **self.network.to_values()}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, values: dict) -> Self:
        return cls(values["inputs"], Network.from_values(values))


@dataclass(frozen=True)
class NeuralNet:
    """Hyperparameters of a dense network that stops after `patience` epochs without a higher validation PR-AUC."""

    hidden_widths: tuple[int, ...] = (128, 64)
    batch_size: int = 512
    batch_norm: bool = True
    learning_rate: float = 1e-3
    weight_decay: float = 1e-4
    dropout: float = 0.3
    max_epochs: int = 40
    patience: int = 5
    balance: str = "weights"
    seed: int = SEED

    @classmethod
    def fit_all(
        cls, data: PreparedFolds, fits: Sequence[Fit]
    ) -> list[NeuralClassifier]:
        """Train one classifier per fit. Early stopping uses the fold's latest training rows, never its validation rows."""

        def fit_fold(fit: Fit) -> NeuralClassifier:
            train_df = data.train.filter(col("fold") == fit.fold)
            return fit.learner.train(
                Folds.single(train_df, TemporalSplit.of(train_df, FIT_SHARE).is_train),
                data.inputs,
            )[0]

        return map_concurrently(data.train.sparkSession, fit_fold, fits)

    @classmethod
    def score_all(
        cls,
        df: DataFrame,
        folds: Sequence[int],
        classifiers: Sequence[NeuralClassifier],
    ) -> DataFrame:
        return score_per_fold(
            df, folds, [classifier.score for classifier in classifiers]
        )

    def train(
        self, fold: Folds, input_cols: Sequence[str]
    ) -> tuple[NeuralClassifier, list[float], list[EpochResult]]:
        """Train on one standardised fold and return the best classifier, per-epoch PR-AUCs and per-epoch results.

        The epochs left in the patience window will run regardless of their scores, so they are trained
        first and then evaluated together.
        """
        balancer = Balancer.of(fold)
        n_rows = balancer.counts[0].require_both(FIT).n
        count_classes(fold.valid, 1)[0].require_both(VALID)
        config = TrainingConfig(
            self.batch_size,
            self.learning_rate,
            self.weight_decay,
            self.dropout,
            self.seed,
        )
        initial_network = Network.random(
            [len(input_cols), *self.hidden_widths, 1], self.seed, self.batch_norm
        )
        epochs = config.epochs(
            initial_network,
            fold.train,
            n_rows,
            input_cols,
            balancer.weight(self.balance, self.seed),
        )

        results, pr_aucs, best_epoch = [], [], 1
        while n_pending := min(self.max_epochs, best_epoch + self.patience) - len(
            pr_aucs
        ):
            results += islice(epochs, n_pending)
            pr_aucs += _validation_pr_aucs(
                [result.network for result in results[-n_pending:]],
                fold.valid,
                input_cols,
            )
            best_epoch = pr_aucs.index(max(pr_aucs)) + 1
        return (
            NeuralClassifier(input_cols, results[best_epoch - 1].network),
            pr_aucs,
            results,
        )


def _validation_pr_aucs(
    networks: Sequence[Network], valid_df: DataFrame, input_cols: Sequence[str]
) -> list[float]:
    logits = posexplode(apply_networks(networks, input_cols)).alias("network", "_z")
    scored_df = valid_df.select(col("is_fraud").alias("label"), logits).withColumn(
        "score", sigmoid(col("_z"))
    )
    metrics_df = bulk_ranking_metrics(materialise(scored_df.drop("_z")), "network")
    pr_aucs = {row.network: row.pr_auc for row in metrics_df.collect()}
    return [pr_aucs[i] for i in range(len(networks))]
