"""Median imputation and standard scaling, fitted on training rows only.

MLlib's Imputer and StandardScaler are not used because they compute an approximate median, scale by
the sample standard deviation, and fit only one fold at a time.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tillwatch.functions.numbers import nested_lit, finite
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.policy import FEATURES
from tillwatch.session import run_concurrently
from tillwatch.sources.records import collect_small, create_small_df

_MOMENTS_SQL = "struct(count(*) n, count({0}) present, avg({0}) mean, var_pop({0}) variance, min({0}) low, max({0}) high)"


def scaled_name(feature: str) -> str:
    """Return the name of a feature's standardised column."""
    return f"z_{feature}"


class Scaling(NamedTuple):
    """Imputation and scaling parameters for one feature."""

    feature: str
    n_train: int = 0
    n_missing: int = 0
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class Preprocessor:
    """Fitted imputation and scaling parameters for all features."""

    scalings: Sequence[Scaling]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "Preprocessor":
        """Fit a preprocessor on the training data."""
        return fit_per_fold(train_df.withColumn("fold", lit(0)), 1, features, features)[
            0
        ]

    @classmethod
    def from_frame(cls, scalings_df: DataFrame) -> Self:
        """Rebuild a preprocessor from the output of `to_frame`."""
        return cls(
            [Scaling(*row) for row in collect_small(scalings_df, "feature scalings")]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the parameters as a DataFrame with one row per feature."""
        return create_small_df(spark, self.scalings, Scaling)

    @property
    def outputs(self) -> list[str]:
        """Names of the columns added by `transform`."""
        return [scaled_name(scaling.feature) for scaling in self.scalings]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the standardised feature columns. Values are never null and are not clipped."""
        return df.withColumns(
            {
                scaled_name(s.feature): (
                    coalesce(finite(s.feature), lit(s.fill_value)) - s.center
                )
                / s.spread
                for s in self.scalings
            }
        )


def fit_per_fold(
    train_df: DataFrame,
    n_folds: int,
    features: Sequence[str],
    imputed_features: Sequence[str],
) -> list[Preprocessor]:
    """Fit one preprocessor per `fold` in shared passes over the data, computing medians only for `imputed_features`."""
    values_df = train_df.select(
        "fold", *(finite(name).cast("double").alias(name) for name in features)
    )
    moments_df = values_df.groupBy("fold").agg(
        *(expr(_MOMENTS_SQL.format(f"`{name}`")).alias(name) for name in features)
    )
    moments, medians = run_concurrently(
        train_df.sparkSession,
        lambda: {row.fold: row for row in moments_df.collect()},
        lambda: (
            exact_quantiles(train_df, imputed_features, [0.5], by=["fold"])
            if imputed_features
            else {}
        ),
    )

    def build_scaling(fold: int, name: str) -> Scaling:
        if fold not in moments:
            return Scaling(name)
        return _scaling_after_imputation(
            name, moments[fold][name], *medians.get((fold, name), [0.0])
        )

    return [
        Preprocessor([build_scaling(fold, name) for name in features])
        for fold in range(n_folds)
    ]


def transform_per_fold(
    df: DataFrame, preprocessors: Sequence[Preprocessor]
) -> DataFrame:
    """Standardise each row with the preprocessor for its `fold`."""
    scaled_cols = {}
    for fold_scalings in zip(
        *(preprocessor.scalings for preprocessor in preprocessors), strict=True
    ):
        feature = fold_scalings[0].feature
        params = nested_lit(
            [[s.fill_value, s.center, s.spread] for s in fold_scalings],
            "array<array<double>>",
        )[col("fold")]
        scaled_cols[scaled_name(feature)] = (
            coalesce(finite(feature), params[0]) - params[1]
        ) / params[2]
    return df.withColumns(scaled_cols)


def _scaling_after_imputation(feature: str, moments: Row, fill_value: float) -> Scaling:
    """Compute scaling parameters by combining the moments of the observed and imputed values."""
    n = moments.n
    n_missing = moments.n - moments.present
    if not moments.present:
        return Scaling(feature, n, n_missing, fill_value, fill_value)
    if moments.low == moments.high:
        return Scaling(feature, n, n_missing, moments.low, moments.low)
    if not math.isfinite(moments.variance):
        raise ValueError(
            f"{feature} can't be scaled: its values run from {moments.low:g} to {moments.high:g}"
        )
    center = moments.mean + (fill_value - moments.mean) * n_missing / n
    sum_squares = (
        moments.present * (moments.variance + (moments.mean - center) ** 2)
        + n_missing * (fill_value - center) ** 2
    )
    return Scaling(
        feature, n, n_missing, fill_value, center, math.sqrt(sum_squares / n)
    )
