"""Unoptimised NumPy reference implementations of the statistics, following their definitions directly."""

import numpy as np
import pandas as pd

from tillwatch.policy import FEATURES


def average_precision(labels, scores) -> float:
    """Return the mean precision, using each fraud's score as an inclusive threshold."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    all_scores = np.sort(scores)
    fraud_scores = np.sort(scores[labels == 1])
    return np.mean(
        (len(fraud_scores) - fraud_scores.searchsorted(fraud_scores))
        / (len(all_scores) - all_scores.searchsorted(fraud_scores))
    )


def interpolated_area(labels, scores, steps: int = 400) -> float:
    """Integrate the PR curve numerically, interpolating true and false positives linearly across tied scores."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    thresholds, fraud_counts = np.unique(scores[labels == 1], return_counts=True)
    above = scores > thresholds[:, None]
    tied = scores == thresholds[:, None]
    midpoints = (np.arange(steps)[:, None] + 0.5) / steps
    precision = (above @ labels + fraud_counts * midpoints) / (
        above.sum(axis=1) + tied.sum(axis=1) * midpoints
    )
    return precision.mean(axis=0) @ fraud_counts / fraud_counts.sum()


def bootstrap_summary(statistic, labels, *scores, resamples: int = 3000) -> np.ndarray:
    """Return a statistic's mean, 2.5% and 97.5% quantiles under the standard bootstrap, skipping fraud-free resamples."""
    rng = np.random.default_rng(0)
    resample_indices = (
        rng.integers(len(labels), size=len(labels)) for _ in range(resamples)
    )
    values = [
        statistic(labels[idx], *(model_scores[idx] for model_scores in scores))
        for idx in resample_indices
        if labels[idx].any()
    ]
    return np.array([np.mean(values), *np.quantile(values, [0.025, 0.975])])


def standardise(train_df: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Impute and scale the features of `df` using the training set's median, mean and standard deviation."""
    median = train_df[list(FEATURES)].median()
    imputed_df = train_df[list(FEATURES)].fillna(median)
    return (
        (df[list(FEATURES)].fillna(median) - imputed_df.mean())
        / imputed_df.std(ddof=0).replace(0, 1)
    ).to_numpy()


def predict_probabilities(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(coefficients[0] + features @ coefficients[1:])))


def balanced_class_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Fit a logistic regression by damped iteratively reweighted least squares and return the intercept and slopes."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0.0] + [penalty] * features.shape[1])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(80):
        p = predict_probabilities(features, coefficients)
        gradient = design_matrix.T @ (weights * (p - targets)) + ridge @ coefficients
        coefficients -= 0.4 * np.linalg.solve(
            (design_matrix.T * (weights * p * (1 - p))) @ design_matrix + ridge,
            gradient,
        )
    return coefficients


def platt(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with smoothed targets and return the sigmoid's intercept and slope."""
    n_fraud = labels.sum()
    targets = np.where(
        labels == 1, (n_fraud + 1) / (n_fraud + 2), 1 / (len(labels) - n_fraud + 2)
    )
    return logistic(scores[:, None], targets, np.ones(len(labels)), penalty=0)


def isotonic(fraud_counts: np.ndarray, row_counts: np.ndarray) -> list[float]:
    """Fit an isotonic regression to counts sorted by score, using the max-min formula, and return the fraud rates."""
    cum_frauds = np.append(0, fraud_counts.cumsum())
    cum_rows = np.append(0, row_counts.cumsum())
    return [
        (
            (cum_frauds[i + 1 :] - cum_frauds[: i + 1, None])
            / (cum_rows[i + 1 :] - cum_rows[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(row_counts))
    ]


def validation_pr_auc(
    train_df: pd.DataFrame, validation_df: pd.DataFrame, penalty: float = 1.0
) -> float:
    """Fit a class-balanced logistic regression on the training set and return its PR-AUC on the validation set."""
    labels = train_df.is_fraud.to_numpy(int)
    coefficients = logistic(
        standardise(train_df, train_df), labels, balanced_class_weights(labels), penalty
    )
    return average_precision(
        validation_df.is_fraud,
        predict_probabilities(standardise(train_df, validation_df), coefficients),
    )


def population_stability_index(
    expected: np.ndarray, actual: np.ndarray, bin_edges
) -> float:
    def bin_proportions(values: np.ndarray) -> np.ndarray:
        bins = np.searchsorted(bin_edges, values[~np.isnan(values)], side="right")
        return np.bincount(bins, minlength=len(bin_edges) + 1) / len(values) + 1e-6

    return (bin_proportions(actual) - bin_proportions(expected)) @ np.log(
        bin_proportions(actual) / bin_proportions(expected)
    )


def is_near_quantile(values: np.ndarray, estimate: float, quantile: float) -> bool:
    """Return whether the estimate's rank is within `0.001 * len(values) + 1` of the target quantile's rank."""
    tolerance = 0.001 * len(values) + 1
    return (values < estimate).sum() <= quantile * len(values) + tolerance and (
        (values <= estimate).sum() >= quantile * len(values) - tolerance
    )
