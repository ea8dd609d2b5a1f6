"""Bundle a model and its preprocessing into one artefact to prevent training-serving skew."""

import json
import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, struct, when

from tillwatch.functions.verdicts import decision
from tillwatch.models.boosting import TreeClassifier
from tillwatch.models.estimators import MllibClassifier
from tillwatch.models.learning import Classifier, Learner, PreparedFolds, fit_one
from tillwatch.models.logistic import LinearClassifier
from tillwatch.models.neural import NeuralClassifier
from tillwatch.models.preprocessing import Preprocessor, Scaling
from tillwatch.policy import FEATURES, REVIEW_THRESHOLD
from tillwatch.sources import files
from tillwatch.sources.store import VersionLog
from tillwatch.sources.tables import read_table, table_path

MANIFEST_FILE = "model.json"

_CLASSIFIERS_BY_KIND = {
    classifier_cls.kind: classifier_cls
    for classifier_cls in (
        LinearClassifier,
        TreeClassifier,
        NeuralClassifier,
        MllibClassifier,
    )
}


class MissingModelError(RuntimeError):
    """Raised when the expected model is missing or unusable."""


@dataclass(frozen=True)
class FraudModel:
    """A model that predicts fraud probability from raw features, on batch or streaming DataFrames."""

    preprocessor: Preprocessor
    classifier: Classifier

    @classmethod
    def fit(cls, data: PreparedFolds, learner: Learner) -> Self:
        """Fit a learner on a prepared holdout split."""
        return cls(data.preprocessors[0], fit_one(data, learner))

    @property
    def kind(self) -> str:
        """The classifier type, such as "logistic" or "gbm"."""
        return self.classifier.kind

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the fraud probability as `output_col`."""
        scored_df = self.classifier.score(self.preprocessor.transform(df))
        return scored_df.select(*df.columns, col("score").alias(output_col))

    def decide(self, df: DataFrame, threshold: float | None = None) -> DataFrame:
        """Add `fraud_probability`, the `decision` and the `threshold` used (default: `REVIEW_THRESHOLD`)."""
        threshold = REVIEW_THRESHOLD if threshold is None else threshold
        decision_expr = decision(col("fraud_probability"), threshold)
        return self.score(df, "fraud_probability").withColumns(
            {"decision": decision_expr, "threshold": lit(float(threshold))}
        )

    def save(self, spark: SparkSession, path: str) -> str:
        """Save a new version under `path` and return its directory."""
        with VersionLog(spark, path).write() as folder:
            manifest = {
                "kind": self.kind,
                "preprocessing": [
                    scaling._asdict() for scaling in self.preprocessor.scalings
                ],
                "classifier": self.classifier.save(spark, folder),
            }
            files.write_text(spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest))
        return folder

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a specific version directory, or the latest committed version under `path`."""
        folder, manifest = read_manifest(spark, path)
        preprocessor = Preprocessor(
            [Scaling(**scaling) for scaling in manifest["preprocessing"]]
        )
        return cls(
            preprocessor,
            _CLASSIFIERS_BY_KIND[manifest["kind"]].load(
                spark, folder, manifest["classifier"]
            ),
        )

    @classmethod
    def from_terms(cls, terms_df: DataFrame) -> Self:
        """Build a logistic model from rows of `term`, `fill_value`, `center`, `spread` and `weight`.

        A term that is not a known feature is constant at its fill value, so it contributes to the intercept.
        """
        is_feature = col("term").isin(*FEATURES)
        numeric_cols = ("fill_value", "center", "spread", "weight")
        intercept_contribution = expr(
            "try_divide(weight * (fill_value - center), spread)"
        )
        n_terms, n_complete, intercept, feature_terms = terms_df.agg(
            count("*"),
            count(intercept_contribution),
            F.sum(when(~is_feature, intercept_contribution)),
            collect_set(when(is_feature, struct("term", *numeric_cols))),
        ).first()
        if not n_terms:
            raise MissingModelError("the saved model has no terms")
        if n_complete < n_terms or not all(
            math.isfinite(term[name]) for term in feature_terms for name in numeric_cols
        ):
            raise MissingModelError(
                "the saved model lacks a weight or a part of its preprocessing"
            )
        feature_terms.sort(key=lambda term: FEATURES.index(term.term))
        preprocessor = Preprocessor(
            [
                Scaling(
                    t.term, fill_value=t.fill_value, center=t.center, spread=t.spread
                )
                for t in feature_terms
            ]
        )
        coefficients = [intercept or 0.0, *(term.weight for term in feature_terms)]
        return cls(preprocessor, LinearClassifier(preprocessor.outputs, coefficients))


def read_manifest(spark: SparkSession, path: str) -> tuple[str, dict]:
    """Return the directory and manifest of a specific version, or of the latest committed version under `path`."""
    latest_version = next(VersionLog(spark, path).newest_first(), None)
    folder = latest_version.folder if latest_version else path
    if not files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise MissingModelError(f"no model is saved at {path}; train one first")
    return folder, json.loads(files.read_text(spark, f"{folder}/{MANIFEST_FILE}"))


def load_deployed_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> FraudModel:
    """Load the artefact at `model_dir` if given, otherwise the model in the `saved_model` table."""
    if model_dir:
        return FraudModel.load(spark, model_dir)
    if not files.exists(spark, table_path(data_dir, "saved_model")):
        raise MissingModelError(f"there is no saved_model table in {data_dir}")
    return FraudModel.from_terms(read_table(spark, data_dir, "saved_model"))
