"""Shared training infrastructure: preprocessed folds and the interface for fitting models in batches."""

from collections.abc import Callable, Hashable, Sequence
from copy import copy
from functools import reduce
from typing import ClassVar, NamedTuple, Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, expr, get, lit

from tillwatch.functions.numbers import nested_lit, finite
from tillwatch.models.preprocessing import (
    Preprocessor,
    fit_per_fold,
    scaled_name,
    transform_per_fold,
)
from tillwatch.operators.balancing import Balancer, ClassCounts
from tillwatch.operators.splits import TRAIN, Folds
from tillwatch.operators.synthetic import generate_synthetic_frauds
from tillwatch.policy import FEATURES
from tillwatch.session import map_concurrently, run_concurrently
from tillwatch.sources.workspace import materialise

# Unlike the weighting strategies of `Balancer`, SMOTE balances classes by adding rows. Every row then has weight 1.
SMOTE = "smote"


class PreparedFolds:
    """Folds whose standardisation and class weights are derived only from each fold's own training rows."""

    def __init__(
        self, folds: Folds, features: Sequence[str], imputed_features: Sequence[str]
    ) -> None:
        self.folds = folds
        self.inputs = [scaled_name(name) for name in features]
        self.balancer, self.preprocessors = run_concurrently(
            folds.rows.sparkSession,
            lambda: Balancer.of(folds),
            lambda: fit_per_fold(folds.train, folds.count, features, imputed_features),
        )
        self.scaled = Folds(
            transform_per_fold(folds.rows, self.preprocessors), folds.count
        )
        self._shared: dict[Hashable, object] = {}

    @classmethod
    def for_validation(cls, folds: Folds, features: Sequence[str] = FEATURES) -> Self:
        """Prepare folds for scoring only their own rows, skipping medians for features with no missing values."""
        missing_counts = folds.rows.agg(
            *(count_if(finite(name).isNull()) for name in features)
        ).first()
        return cls(
            folds,
            features,
            [
                name
                for name, n_missing in zip(features, missing_counts, strict=True)
                if n_missing
            ],
        )

    @classmethod
    def holdout(
        cls, rows: DataFrame, is_train: Column, features: Sequence[str] = FEATURES
    ) -> Self:
        """Prepare a single train/validation split of the labelled rows, for a model that will also score new data."""
        return cls(Folds.single(rows, is_train), features, features)

    @property
    def train(self) -> DataFrame:
        """The standardised training rows of all folds."""
        return self.scaled.train

    @property
    def valid(self) -> DataFrame:
        """The standardised validation rows of all folds."""
        return self.scaled.valid

    def weight(self, strategy: str, seed: int) -> Column:
        """Return the sample weight of each training row under a balancing strategy."""
        strategy = _resolve_weighting(strategy)
        return self.shared(
            ("weight", strategy, seed), lambda: self.balancer.weight(strategy, seed)
        )

    def fitted_counts(self, fit: "Fit") -> ClassCounts:
        """Return a fit's training row count per class, after any resampling."""
        balancing = _resolve_weighting(fit.learner.balance), fit.learner.seed
        return self.shared(
            ("counts", *balancing), lambda: self.balancer.resampled_counts(*balancing)
        )[fit.fold]

    def unscaled(self) -> Self:
        """Return the same folds with missing values imputed but the features left in their original units."""
        variant = self._variant()
        variant.preprocessors = [
            Preprocessor(
                [
                    scaling._replace(center=0.0, spread=1.0)
                    for scaling in preprocessor.scalings
                ]
            )
            for preprocessor in self.preprocessors
        ]
        variant.scaled = Folds(
            transform_per_fold(self.folds.rows, variant.preprocessors), self.folds.count
        )
        return variant

    def sampled_for(self, learner: "Learner") -> Self:
        """Return the folds to fit a learner on, with synthetic frauds added if it uses SMOTE."""
        if learner.balance != SMOTE:
            return self
        return self.shared(
            (SMOTE, learner.seed), lambda: self._with_synthetic_frauds(learner.seed)
        )

    def _with_synthetic_frauds(self, seed: int) -> Self:
        """Apply SMOTE to each fold's training rows. A synthetic row inherits the ID and timestamp of its base row."""

        def synthesise(fold: int) -> DataFrame:
            smote_df = generate_synthetic_frauds(
                self.train.filter(col("fold") == fold),
                self.inputs,
                seed=seed,
                keep=["ts"],
            )
            feature_exprs = (
                f"features[{i}] AS `{name}`" for i, name in enumerate(self.inputs)
            )
            return smote_df.selectExpr(
                f"{fold} AS fold",
                "base_txn_id AS txn_id",
                "ts",
                "1 AS is_fraud",
                *feature_exprs,
            )

        fold_dfs = map_concurrently(
            self.train.sparkSession, synthesise, range(self.folds.count)
        )
        synthetic_df = materialise(reduce(DataFrame.union, fold_dfs)).withColumn(
            "fold_role", lit(TRAIN)
        )
        variant = self._variant()
        variant.scaled = Folds(
            self.scaled.rows.unionByName(synthetic_df, allowMissingColumns=True),
            self.folds.count,
        )
        variant.balancer = Balancer.of(variant.scaled)
        return variant

    def _variant(self) -> Self:
        variant = copy(self)
        variant._shared = {}
        return variant

    def shared[T](self, key: Hashable, compute: Callable[[], T]) -> T:
        """Cache the result of `compute` under `key`, so that all fits on these folds can reuse it."""
        if key not in self._shared:
            self._shared[key] = compute()
        return self._shared[key]


class Classifier(Protocol):
    """A fitted model that takes standardised features."""

    kind: ClassVar[str]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `score`, the fraud probability."""

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write any large artefacts to `folder`, and return the remaining state as JSON-serialisable values."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str, values: dict) -> Self:
        """Restore a classifier from the output of `save`."""


class Learner(Protocol):
    """The hyperparameters of an unfitted model. Learners are frozen dataclasses."""

    balance: str
    seed: int

    @classmethod
    def fit_all(cls, data: PreparedFolds, fits: Sequence["Fit"]) -> list[Classifier]:
        """Train a batch of fits of this learner type. Every fit's fold must contain both classes."""

    @classmethod
    def score_all(
        cls, rows: DataFrame, folds: Sequence[int], classifiers: Sequence[Classifier]
    ) -> DataFrame:
        """Score the rows of each classifier's fold, adding `score` and `fit`, the classifier's index."""


class Fit(NamedTuple):
    """A learner paired with the fold to train it on."""

    fold: int
    learner: Learner


def fit_one(data: PreparedFolds, learner: Learner) -> Classifier:
    """Fit a learner on a single split."""
    data = data.sampled_for(learner)
    fit = Fit(0, learner)
    data.fitted_counts(fit).require_both(TRAIN)
    return learner.fit_all(data, [fit])[0]


def replicate_per_fit(rows: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Replicate each row once per fit on its fold, adding the fit's index as `fit`. Requires no shuffle."""
    fits_by_fold = [
        [fit for fit, fit_fold in enumerate(folds) if fit_fold == fold]
        for fold in range(max(folds, default=0) + 1)
    ]
    return rows.withColumn(
        "fit", explode(get(nested_lit(fits_by_fold, "array<array<int>>"), "fold"))
    )


def score_per_fold(
    rows: DataFrame,
    folds: Sequence[int],
    scorers: Sequence[Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Implement `Learner.score_all` for models that each add their own `score`, scanning each fold only once."""

    def score_fold(fold: int) -> DataFrame:
        fit_indices = [fit for fit, fit_fold in enumerate(folds) if fit_fold == fold]
        scored_df = rows.filter(col("fold") == fold)
        for fit in fit_indices:
            scored_df = scorers[fit](scored_df).withColumnRenamed(
                "score", f"_score_{fit}"
            )
        score_structs = ", ".join(
            f"struct({fit} AS fit, _score_{fit} AS score)" for fit in fit_indices
        )
        return scored_df.select(*rows.columns, expr(f"inline(array({score_structs}))"))

    return reduce(DataFrame.union, map(score_fold, sorted(set(folds))))


def _resolve_weighting(strategy: str) -> str:
    return "none" if strategy == SMOTE else strategy
