"""Ranking and calibration metrics for fraud scores.

Functions here take scored rows: a `label` of 0 or 1, a non-null `score`, and any grouping columns
named in `by`. Scores are never rounded or binned, except in the explicitly approximate summary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    signum,
    try_divide,
)

from tillwatch.functions.bins import SCORE_BINS, score_bin
from tillwatch.functions.numbers import is_valid_label, is_probability
from tillwatch.operators.ordering import BlockedWindow

AREA_METHODS = ("step", "trapezoid", "interpolated")

# The mergeable summary uses equal-width log-odds bins, which give fine resolution near both 0 and 1.
SUMMARY_LOG_ODDS_LIMIT = 40.0
SUMMARY_BINS_PER_LOG_ODDS = 2048


def valid_scores(
    rows: DataFrame, label: str, score_columns: Sequence[str]
) -> DataFrame:
    """Unpivot the score columns into `model` and `score`, keeping rows with a valid label and score."""
    labelled_df = rows.filter(is_valid_label(label)).select(
        col(label).cast("int").alias("label"), *score_columns
    )
    return labelled_df.unpivot("label", list(score_columns), "model", "score").filter(
        is_probability("score")
    )


def valid_score_pairs(rows: DataFrame, label: str) -> DataFrame:
    """Select `label`, `score_a` and `score_b` from the rows where all three are valid."""
    valid_df = rows.filter(
        is_valid_label(label) & is_probability("score_a") & is_probability("score_b")
    )
    return valid_df.select(col(label).cast("int").alias("label"), "score_a", "score_b")


def class_counts() -> list[Column]:
    """Return aggregate expressions that count the `frauds` and `legits` among scored rows."""
    return [F.sum("label").alias("frauds"), F.sum(1 - col("label")).alias("legits")]


def score_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct score, with its `frauds` and `legits` and `tp`, `fp`, `fn`, `tn` at that threshold."""
    counts_df = scored_df.select(
        *by, "score", col("label").alias("frauds"), (1 - col("label")).alias("legits")
    )
    return score_curve_from_counts(counts_df, by)


def score_curve_from_counts(counted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `score_curve` from pre-aggregated rows with a `score` and counts of `frauds` and `legits`."""
    return _confusion_along(
        counted, BlockedWindow.plan(_with_descending_score_key(counted), by, "_depth")
    )


def pr_area(method: str = "step") -> Column:
    """Return an aggregate over a score curve for the precision-recall AUC, which is null if there are no frauds.

    "step" gives average precision. "trapezoid" applies the trapezoidal rule. "interpolated"
    interpolates true and false positives linearly between points and integrates exactly.
    """
    frauds = col("frauds").cast("double")
    n_at_score = col("frauds") + col("legits")
    n_flagged = col("tp") + col("fp")
    frauds_above = col("tp") - frauds
    n_above = n_flagged - n_at_score
    precision = col("tp") / n_flagged
    fraud_rate = frauds / n_at_score
    match method:
        case "step":
            height = precision
        case "trapezoid":
            height = (
                precision + coalesce(try_divide(frauds_above, n_above), precision)
            ) / 2
        case "interpolated":
            log_ratio = coalesce(log1p(try_divide(n_at_score, n_above)), lit(0.0))
            height = (
                fraud_rate
                + (frauds_above - fraud_rate * n_above) / n_at_score * log_ratio
            )
        case _:
            raise ValueError(
                f"unknown area method {method!r}; choose from {AREA_METHODS}"
            )
    return try_divide(F.sum(frauds * height), F.sum(frauds))


def roc_auc_aggregate() -> Column:
    """Return an aggregate over a score curve for the ROC AUC, with tied fraud/legitimate pairs counting as half."""
    frauds = col("frauds").cast("double")
    discordant_pairs = F.sum(frauds * (col("fp") - col("legits") / 2))
    return 1 - try_divide(discordant_pairs, F.sum(frauds) * F.sum("legits"))


def curve_metrics(curve_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n`, `n_fraud`, `pr_auc`, `roc_auc` and `brier` for each group of a score curve."""
    n = F.sum(col("frauds") + col("legits"))
    squared_errors = expr("frauds * (1 - score) * (1 - score) + legits * score * score")
    return curve_df.groupBy(*by).agg(
        coalesce(n, lit(0)).alias("n"),
        coalesce(F.sum("frauds"), lit(0)).alias("n_fraud"),
        pr_area().alias("pr_auc"),
        roc_auc_aggregate().alias("roc_auc"),
        try_divide(F.sum(squared_errors), n).alias("brier"),
    )


def ranking_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact `curve_metrics` from scored rows."""
    return curve_metrics(score_curve(scored_df, by), by)


def summarise_scores(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a histogram of probabilities with a fixed number of bins. Summaries can be merged with a union."""
    score = col("score")
    log_odds = coalesce(log(score) - log1p(-score), signum(score - 0.5) * float("inf"))
    clamped = least(
        greatest(log_odds, lit(-SUMMARY_LOG_ODDS_LIMIT)), lit(SUMMARY_LOG_ODDS_LIMIT)
    )
    return scored_df.groupBy(
        *by, floor(clamped * SUMMARY_BINS_PER_LOG_ODDS).alias("bin")
    ).agg(*class_counts())


def summary_metrics(summaries_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact counts and approximate `pr_auc` and `roc_auc` from a union of any number of summaries."""
    counts_df = summaries_df.withColumn("score", col("bin").cast("double"))
    return curve_metrics(
        _confusion_along(counts_df, BlockedWindow(by, "_depth")), by
    ).drop("brier")


def reliability_curve(
    scored_df: DataFrame, by: Sequence[str] = (), bins: int = SCORE_BINS
) -> DataFrame:
    """Compute the mean score and observed fraud rate in each non-empty, equal-width score bin."""
    binned_df = scored_df.groupBy(*by, score_bin(col("score"), bins).alias("bin")).agg(
        count("*").alias("n"),
        avg("score").alias("mean_score"),
        avg("label").alias("observed_rate"),
    )
    bin_edges = [
        ((col("bin") - 1) / bins).alias("bin_lo"),
        (col("bin") / bins).alias("bin_hi"),
    ]
    return binned_df.select(*by, "bin", *bin_edges, "n", "mean_score", "observed_rate")


def _with_descending_score_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_depth", -col("score"))


def _confusion_along(counted: DataFrame, ordering: BlockedWindow) -> DataFrame:
    """Compute the confusion matrix at each `score` threshold from pre-aggregated `frauds` and `legits` counts."""
    frauds, legits = col("frauds"), col("legits")
    per_score_df = counted.groupBy(*ordering.keys, "score").agg(
        F.sum(frauds).alias("frauds"), F.sum(legits).alias("legits")
    )
    cumulative_df = ordering.running(
        _with_descending_score_key(per_score_df),
        preceding={"_frauds_above": frauds, "_legits_above": legits},
        total={"_frauds": frauds, "_legits": legits},
        summed_from=_with_descending_score_key(counted),
    )
    tp = col("_frauds_above") + frauds
    fp = col("_legits_above") + legits
    confusion_cols = {
        "tp": tp,
        "fp": fp,
        "fn": col("_frauds") - tp,
        "tn": col("_legits") - fp,
    }
    return cumulative_df.withColumns(confusion_cols).select(
        *per_score_df.columns, *confusion_cols
    )
