"""Map scores and metrics to decisions, status labels and alerts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillwatch.policy import PSI_MAJOR, PSI_MODERATE, REVIEW_THRESHOLD


def decision(probability: Column, threshold: float = REVIEW_THRESHOLD) -> Column:
    """Return "review" for payments at or above the threshold, and "approve" otherwise."""
    return when(probability >= threshold, "review").otherwise("approve")


def outcome(
    score: Column, label: Column, threshold: float = REVIEW_THRESHOLD
) -> Column:
    """Return the confusion matrix category for a score and its ground-truth label."""
    is_flagged = score >= threshold
    is_fraud = label == 1
    return (
        when(is_flagged & is_fraud, "caught")
        .when(is_flagged, "false_block")
        .when(is_fraud, "missed")
        .otherwise("passed")
    )


def psi_verdict(psi: Column) -> Column:
    """Classify drift severity from the population stability index (PSI). Returns null for a null PSI."""
    return (
        when(psi < PSI_MODERATE, "stable")
        .when(psi < PSI_MAJOR, "moderate shift — investigate")
        .when(psi.isNotNull(), "major shift — retrain")
    )


def psi_alert(psi: Column) -> Column:
    """Check whether the PSI exceeds the alert threshold. Returns false for a null PSI."""
    return coalesce(psi > PSI_MAJOR, lit(False))


def difference_verdict(ci_lower: Column, ci_upper: Column) -> Column:
    """Report statistical significance from the confidence interval for "model A minus model B"."""
    return (
        when(ci_lower > 0, "A significantly better")
        .when(ci_upper < 0, "B significantly better")
        .otherwise("difference not significant (CI straddles 0)")
    )
