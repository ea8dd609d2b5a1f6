"""Bayesian logistic regression with standard normal priors on the slopes and a flat prior on the intercept.

For large samples the posterior is approximately normal around its mode (the Laplace approximation), which
is checked at a few probe points. With few fraud cases it can be skewed, and adaptive importance sampling
then corrects the approximation. All draws are weighted in the same pass over the data, whereas MCMC would
need one pass per draw.
"""

from collections.abc import Iterator, Sequence
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.models.logistic import NewtonSolver, minimise_log_loss
from tillwatch.policy import SEED

# Accept the Laplace approximation if the standard deviation of its log-density error at the probes is below tolerance.
N_PROBES = 64
NORMAL_TOLERANCE = 0.15

# Importance sampling: draws per pass, minimum effective sample size and maximum number of passes.
N_DRAWS = 2048
ENOUGH_DRAWS = 500
MAX_ADAPTATIONS = 8
TAIL_DEGREES_OF_FREEDOM = 6

_PRODUCTS_PER_CHUNK = 2**17


class Posterior(NamedTuple):
    """Posterior mean and credible interval for the intercept and each slope."""

    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray


def logistic_posterior(
    train_df: DataFrame, inputs: Sequence[str], alpha: float = 0.05, seed: int = SEED
) -> Posterior:
    """Estimate the posterior mean and credible intervals from unweighted training data containing both classes."""
    map_solver = NewtonSolver(len(inputs), penalty=1.0)
    minimise_log_loss(
        train_df.selectExpr(*inputs, "is_fraud AS target", "1 AS weight", "0 AS fit"),
        inputs,
        [map_solver],
    )
    center, covariance = map_solver.point, np.linalg.inv(map_solver.curvature)
    rng = np.random.default_rng(seed)
    n_params = len(center)

    def evaluate_log_posterior(
        standard_draws: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        draws = center + standard_draws @ np.linalg.cholesky(covariance).T
        return (
            draws,
            _log_likelihoods(train_df, inputs, draws)
            - (draws[:, 1:] ** 2).sum(axis=1) / 2,
        )

    probes = rng.standard_normal((N_PROBES, n_params))
    if (
        np.std(evaluate_log_posterior(probes)[1] + (probes**2).sum(axis=1) / 2)
        < NORMAL_TOLERANCE
    ):
        half_width = NormalDist().inv_cdf(1 - alpha / 2) * np.sqrt(np.diag(covariance))
        return Posterior(center, center - half_width, center + half_width)

    for _ in range(MAX_ADAPTATIONS):
        standard_draws = rng.standard_normal((N_DRAWS, n_params)) / np.sqrt(
            rng.chisquare(TAIL_DEGREES_OF_FREEDOM, (N_DRAWS, 1))
            / TAIL_DEGREES_OF_FREEDOM
        )
        draws, log_posterior = evaluate_log_posterior(standard_draws)
        log_weights = log_posterior + (
            TAIL_DEGREES_OF_FREEDOM + n_params
        ) / 2 * np.log1p((standard_draws**2).sum(axis=1) / TAIL_DEGREES_OF_FREEDOM)
        weights = np.exp(log_weights - log_weights.max())
        weights /= weights.sum()
        effective_sample_size = 1 / (weights**2).sum()
        if effective_sample_size >= ENOUGH_DRAWS:
            break
        adaptation_rate = effective_sample_size / (effective_sample_size + 2 * n_params)
        deviations = draws - center
        center = center + adaptation_rate * weights @ deviations
        covariance = (1 - adaptation_rate) * covariance + adaptation_rate * (
            weights * deviations.T
        ) @ deviations
    else:
        raise RuntimeError(
            f"the posterior did not settle: {effective_sample_size:.0f} effective draws of {ENOUGH_DRAWS} needed"
        )
    bounds = np.quantile(
        draws,
        [alpha / 2, 1 - alpha / 2],
        axis=0,
        weights=weights,
        method="inverted_cdf",
    )
    return Posterior(weights @ draws, *bounds)


def _log_likelihoods(
    train_df: DataFrame, inputs: Sequence[str], draws: np.ndarray
) -> np.ndarray:
    """Compute each draw's log-likelihood. Each task scans its partition once and emits one partial sum per draw."""
    rows_per_chunk = _PRODUCTS_PER_CHUNK // len(draws)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(draws))
        for batch in batches:
            for chunk in np.array_split(
                np.column_stack(batch.columns), len(batch) // rows_per_chunk + 1
            ):
                margins = chunk @ draws.T
                total += (
                    np.minimum(margins, 0) - np.log1p(np.exp(-np.abs(margins)))
                ).sum(axis=0)
        yield pa.record_batch({"draw": np.arange(len(draws)), "part": total})

    label_sign = 2.0 * col("is_fraud") - 1
    signed_df = train_df.select(
        label_sign.alias("_intercept"),
        *((label_sign * col(name)).alias(name) for name in inputs),
    )
    sums_df = (
        signed_df.mapInArrow(compute_partial_sums, "draw bigint, part double")
        .groupBy("draw")
        .sum("part")
    )
    return sums_df.toArrow().sort_by("draw").column(1).to_numpy()
