"""Adapt any MLlib classifier to `Learner`, reusing the same folds, balancing, model selection and artefact format."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.models.learning import Fit, PreparedFolds, score_per_fold
from tillwatch.policy import SEED
from tillwatch.session import map_concurrently


@dataclass(frozen=True)
class MllibClassifier:
    """A fitted pipeline of a `VectorAssembler` followed by an MLlib classifier."""

    kind: ClassVar[str] = "mllib"
    stages: PipelineModel

    def score(self, rows: DataFrame) -> DataFrame:
        return self.stages.transform(rows).select(
            *rows.columns, vector_to_array("_probability")[1].alias("score")
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        self.stages.write().session(spark).save(f"{folder}/stages")
        return {}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, values: dict) -> Self:
        return cls(PipelineModel.read().session(spark).load(f"{folder}/stages"))


@dataclass(frozen=True)
class MllibLearner:
    """An unfitted MLlib classifier that supports `weightCol`, such as `RandomForestClassifier(maxDepth=6)`."""

    estimator: ProbabilisticClassifier
    balance: str = "weights"
    seed: int = SEED

    @classmethod
    def fit_all(cls, data: PreparedFolds, fits: Sequence[Fit]) -> list[MllibClassifier]:
        def fit_fold(fit: Fit) -> MllibClassifier:
            weight = data.weight(fit.learner.balance, fit.learner.seed)
            train_df = (
                data.train.filter(col("fold") == fit.fold)
                .withColumn("_weight", weight)
                .filter("_weight > 0")
            )
            estimator = fit.learner.estimator.copy().setParams(
                featuresCol="_x",
                labelCol="is_fraud",
                weightCol="_weight",
                probabilityCol="_probability",
            )
            assembler = VectorAssembler(inputCols=data.inputs, outputCol="_x")
            return MllibClassifier(
                Pipeline(stages=[assembler, estimator]).fit(train_df)
            )

        return map_concurrently(data.train.sparkSession, fit_fold, fits)

    @classmethod
    def score_all(
        cls,
        rows: DataFrame,
        folds: Sequence[int],
        classifiers: Sequence[MllibClassifier],
    ) -> DataFrame:
        return score_per_fold(
            rows, folds, [classifier.score for classifier in classifiers]
        )
