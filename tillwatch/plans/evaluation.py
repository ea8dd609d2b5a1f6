"""Jobs that evaluate scores against labels: metrics, thresholds, calibration and confidence intervals."""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch.functions.verdicts import difference_verdict
from tillwatch.models.recalibration import IsotonicCorrection, score_levels
from tillwatch.operators import ranking, thresholds
from tillwatch.operators.bootstrap import Bootstrap, require_frauds
from tillwatch.operators.splits import TemporalSplit
from tillwatch.plans.inputs import HOLDOUT_MODELS, holdout_scores
from tillwatch.policy import COSTS, REVIEW_THRESHOLD, SEED, Costs
from tillwatch.session import run_concurrently
from tillwatch.sources.records import create_small_df
from tillwatch.sources.scores_csv import read_scores, write_scores
from tillwatch.sources.store import Outputs, VersionLog
from tillwatch.sources.tables import read_table
from tillwatch.sources.transactions import read_ledger
from tillwatch.sources.workspace import materialise

log = logging.getLogger(__name__)


def core_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact PR-AUC, ROC-AUC and Brier score on the labelled test set."""
    return _fill_missing_models(
        ranking.ranking_metrics(
            holdout_scores(spark, data_dir, *HOLDOUT_MODELS), ["model"]
        )
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PR-AUC and ROC-AUC in one pass, from a fixed-size summary that can be merged across batches."""
    summary = ranking.summarise_scores(
        holdout_scores(spark, data_dir, *HOLDOUT_MODELS), ["model"]
    )
    return _fill_missing_models(ranking.summary_metrics(summary, ["model"]))


def pr_auc_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step, trapezoidal and interpolated PR-AUC from the same curve, since tools differ in which they use."""
    curve = ranking.score_curve(
        holdout_scores(spark, data_dir, *HOLDOUT_MODELS), ["model"]
    )
    areas = curve.groupBy("model").agg(
        *(ranking.pr_area(method).alias(method) for method in ranking.AREA_METHODS)
    )
    return _fill_missing_models(areas).unpivot("model", None, "method", "area")


def cost_curve(spark: SparkSession, data_dir: str, costs: Costs = COSTS) -> DataFrame:
    """Compute confusion counts, precision, recall and cost at every distinct `score_a` threshold."""
    return thresholds.costs_along(
        ranking.score_curve(holdout_scores(spark, data_dir, "score_a")), costs=costs
    )


def cost_threshold(
    spark: SparkSession, data_dir: str, costs: Costs = COSTS
) -> DataFrame:
    """Select each model's review threshold by minimising the cost of false negatives and false positives."""
    curve = ranking.score_curve(
        holdout_scores(spark, data_dir, *HOLDOUT_MODELS), ["model"]
    )
    best_thresholds = thresholds.cheapest_threshold(curve, ["model"], costs)
    return best_thresholds.select(
        "model", "threshold", "fn", "fp", "cost", "precision", "recall"
    )


def confusion_at_threshold(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[float] = (REVIEW_THRESHOLD, 0.5),
    costs: Costs = COSTS,
) -> DataFrame:
    """Compute confusion counts, precision, recall and cost per threshold (by default the deployed one and 0.5)."""
    confusion = thresholds.confusion_at(
        holdout_scores(spark, data_dir, *HOLDOUT_MODELS), levels, ["model"]
    )
    grid = create_small_df(
        spark, product(HOLDOUT_MODELS, levels), "model string, threshold double"
    )
    return thresholds.with_rates(
        grid.join(confusion, grid.columns, "left").fillna(0), costs
    )


def always_negative_baseline(
    spark: SparkSession, data_dir: str, costs: Costs = COSTS
) -> DataFrame:
    """Evaluate an always-negative classifier on the test set, where it has high accuracy but detects no fraud."""
    txns = read_ledger(spark, data_dir)
    return thresholds.never_flag(
        TemporalSplit.of(txns).test(txns).selectExpr("is_fraud AS label"), costs
    )


def calibration_table(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare the mean `score_a` with the observed fraud rate in equal-width score bins."""
    return ranking.reliability_curve(
        holdout_scores(spark, data_dir, "score_a"), bins=bins
    )


def isotonic_recalibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate `score_a` to fraud rates with isotonic regression and save the mapping as `correction`."""
    levels = materialise(score_levels(holdout_scores(spark, data_dir, "score_a")))
    correction = IsotonicCorrection.fit(levels)
    correction.save(
        spark, f"{Outputs.at(spark, out_dir, 'isotonic_recalibration').path}/correction"
    )
    return correction.apply(levels)


def bootstrap_pr_auc_ci(
    spark: SparkSession, data_dir: str, resamples: int = 2000, seed: int = SEED
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the PR-AUC of `score_a`."""
    curve = ranking.score_curve(holdout_scores(spark, data_dir, "score_a"))
    return require_frauds(Bootstrap(resamples, seed=seed).interval(curve))


def paired_bootstrap_diff(
    spark: SparkSession, data_dir: str, resamples: int = 2000, seed: int = SEED
) -> DataFrame:
    """Test whether the two models' PR-AUC differs significantly, using a paired bootstrap."""
    pairs = ranking.valid_score_pairs(
        read_table(spark, data_dir, "holdout_scores"), "y"
    )
    diff_ci = require_frauds(Bootstrap(resamples, seed=seed).difference(pairs)).drop(
        "n_resamples"
    )
    return diff_ci.withColumn("verdict", difference_verdict(col("ci_lo"), col("ci_hi")))


def inference_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Report interpolated PR-AUC with its confidence interval, a paired comparison and calibration from a scores CSV.

    If `csv_path` is not given, the labelled test set is first exported to `scores` in that format, so that other
    tools can verify the report against the same files. The comparison is omitted if there is no `score_b`
    column. The `input_rows` table records how many rows were invalid.
    """
    outputs = Outputs.at(spark, out_dir, "inference_report")
    if csv_path is None:
        with VersionLog(spark, f"{outputs.path}/scores").write() as csv_path:
            write_scores(read_table(spark, data_dir, "holdout_scores"), csv_path)
    raw_scores = materialise(read_scores(spark, csv_path))
    valid_scores = ranking.valid_scores(raw_scores, "y", ["score_a"])
    n_rows = raw_scores.count()
    n_valid = valid_scores.count()
    log.info(
        "%d of %d rows lack a usable label or first score", n_rows - n_valid, n_rows
    )
    counts = create_small_df(
        spark, [(n_rows, n_rows - n_valid)], "n_rows bigint, n_unusable bigint"
    )
    outputs.table("input_rows").replace(counts)

    bootstrap = Bootstrap(seed=seed, method="interpolated")
    estimate_exprs = ("0 AS bin", "n", "boot_mean AS estimate", "ci_lo", "ci_hi")

    def build_pr_auc_section() -> DataFrame:
        pr_auc_ci = require_frauds(
            bootstrap.interval(ranking.score_curve(valid_scores))
        )
        return pr_auc_ci.selectExpr("'pr_auc' AS section", *estimate_exprs)

    def build_diff_section() -> DataFrame:
        diff_ci = bootstrap.difference(
            ranking.valid_score_pairs(raw_scores, "y")
        ).filter("n_fraud > 0")
        return materialise(
            diff_ci.selectExpr("'difference' AS section", *estimate_exprs)
        )

    report = ranking.reliability_curve(valid_scores).selectExpr(
        "'calibration' AS section",
        "bin",
        "n",
        "mean_score AS estimate",
        "observed_rate",
    )
    for section in run_concurrently(
        spark,
        build_pr_auc_section,
        *([build_diff_section] if "score_b" in raw_scores.columns else []),
    ):
        report = report.unionByName(section, allowMissingColumns=True)
    verdict = when(
        col("section") == "difference", difference_verdict(col("ci_lo"), col("ci_hi"))
    )
    return report.select(
        "section",
        "bin",
        "n",
        "estimate",
        "ci_lo",
        "ci_hi",
        "observed_rate",
        verdict.alias("verdict"),
    )


def _fill_missing_models(metrics: DataFrame) -> DataFrame:
    """Add a row with zero counts for each model that has no valid scores."""
    models = create_small_df(
        metrics.sparkSession, [(name,) for name in HOLDOUT_MODELS], "model string"
    )
    count_cols = [name for name in ("n", "n_fraud") if name in metrics.columns]
    return models.join(metrics, "model", "left").fillna(0, count_cols)
