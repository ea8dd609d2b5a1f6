"""Weekly checks that refit each release's calibration on point-in-time data and apply it to subsequent scores."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lead, lit, when

from tillwatch.functions.clock import to_calendar_date, timestamp_lit, week_start
from tillwatch.functions.numbers import sigmoid
from tillwatch.models.recalibration import fit_platt
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.operators.labels import (
    current_labels,
    label_predictions,
    latest_predictions,
)
from tillwatch.operators.monitors import BRIER_TOLERANCE, mean_score_drift
from tillwatch.policy import MATURITY_LAG
from tillwatch.session import map_concurrently
from tillwatch.sources.records import collect_small, create_small_df
from tillwatch.sources.store import Table
from tillwatch.sources.workspace import materialise, scratch_scope

WEEK = timedelta(days=7)


class CalibrationCheck(NamedTuple):
    """The result of a Monday check for one release, including the Platt scaling parameters if it was refitted.

    `n_recent` counts the labelled rows that matured in the last week, and `brier` is their uncalibrated Brier score.
    """

    model_name: str
    checked_on: date
    n_seen: int
    n_recent: int
    brier: float | None
    reason: str | None
    action: str
    slope: float | None = None
    intercept: float | None = None


@dataclass(frozen=True)
class LiveCalibrator:
    """Runs calibration checks on the logged `predictions` of the registered `releases`."""

    predictions: DataFrame
    releases: DataFrame
    txns: DataFrame
    feedback: DataFrame
    maturity_lag: timedelta = MATURITY_LAG
    brier_factor: float = BRIER_TOLERANCE

    @property
    def _registered(self) -> DataFrame:
        return self.predictions.join(
            broadcast_if_small(self.releases.select("model_name")),
            "model_name",
            "left_semi",
        )

    def catch_up(self, checks: Table) -> DataFrame:
        """Backfill missing checks for every Monday within the prediction log, and return the updated table."""
        spark = checks.spark
        registered_df = self._registered
        if not checks.exists():
            checks.replace(create_small_df(spark, [], CalibrationCheck))
        baselines = dict(
            collect_small(
                self.releases.select("model_name", "baseline_brier"), "releases"
            )
        )
        existing_keys = set(
            map(
                tuple,
                collect_small(
                    checks.read().select("model_name", "checked_on"), "checks", 10**6
                ),
            )
        )
        drift_df = (
            mean_score_drift(registered_df)
            .filter("sustained")
            .select("model_name", week_start("day") + WEEK.days)
        )
        drift_keys = set(
            map(tuple, collect_small(drift_df.distinct(), "drifting weeks", 10**6))
        )
        first_week, last_week = registered_df.agg(
            week_start(F.min("scored_at")), week_start(F.max("scored_at"))
        ).first()
        mondays = (
            [
                first_week + n * WEEK
                for n in range(1, (last_week - first_week) // WEEK + 1)
            ]
            if first_week
            else []
        )

        def run_checks(day: date) -> list[CalibrationCheck]:
            pending = {
                name: baseline
                for name, baseline in baselines.items()
                if (name, day) not in existing_keys
            }
            with scratch_scope(spark):
                return self._check(day, pending, drift_keys) if pending else []

        if new_checks := [
            check
            for day_checks in map_concurrently(spark, run_checks, mondays)
            for check in day_checks
        ]:
            checks.add(create_small_df(spark, new_checks, CalibrationCheck))
        return checks.read()

    def corrected(self, checks: DataFrame) -> DataFrame:
        """Calibrate the latest predictions, each with the most recent refit in `checks` as of its scoring date."""
        valid_until = lead("checked_on").over(
            Window.partitionBy("model_name").orderBy("checked_on")
        )
        intervals_df = checks.filter("slope IS NOT NULL").select(
            col("model_name").alias("_model"),
            "checked_on",
            valid_until.alias("_until"),
            "reason",
            "slope",
            "intercept",
        )
        day = to_calendar_date("scored_at")
        is_in_effect = (day >= col("checked_on")) & coalesce(
            day < col("_until"), lit(True)
        )
        joined_df = latest_predictions(self._registered).join(
            broadcast_if_small(intervals_df),
            (col("model_name") == col("_model")) & is_in_effect,
            "left",
        )
        calibrated = when(
            col("slope").isNotNull(), sigmoid(expr("slope * score + intercept"))
        )
        return joined_df.select(
            "model_name",
            "txn_id",
            "scored_at",
            "score",
            col("checked_on").alias("corrected_on"),
            "reason",
            coalesce(calibrated, "score").alias("calibrated"),
        )

    def _check(
        self, day: date, baselines: dict[str, float], drift_keys: set[tuple]
    ) -> list[CalibrationCheck]:
        as_of = datetime.combine(day, time())
        arrived_df = self.txns.filter(col("arrived_at") < timestamp_lit(as_of))
        scored_df = self.predictions.filter(col("scored_at") < timestamp_lit(as_of))
        labels_df = current_labels(arrived_df, self.feedback, as_of, self.maturity_lag)
        labelled_df = materialise(
            label_predictions(scored_df, self.releases, labels_df)
        )
        sq_error = when(
            col("ts") >= timestamp_lit(as_of - self.maturity_lag - WEEK),
            (col("label") - col("score")) ** 2,
        )
        metrics_df = labelled_df.groupBy("model_name").agg(
            count("*"), count(sq_error), avg(sq_error)
        )
        metrics_by_model = {
            name: metrics for name, *metrics in collect_small(metrics_df, "releases")
        }

        checks = {}
        for name, baseline in baselines.items():
            n_seen, n_recent, brier = metrics_by_model.get(name, (0, 0, None))
            is_degraded = brier is not None and brier > self.brier_factor * baseline
            reason = (
                "brier"
                if is_degraded
                else "score_drift" if (name, day) in drift_keys else None
            )
            checks[name] = CalibrationCheck(
                name,
                day,
                n_seen,
                n_recent,
                brier,
                reason,
                "no fit" if reason else "keep",
            )
        if models_to_refit := [
            name for name, check in checks.items() if check.reason and check.n_seen
        ]:
            for name, slope, intercept in fit_platt(
                labelled_df.filter(col("model_name").isin(models_to_refit))
            ).collect():
                checks[name] = checks[name]._replace(
                    action="refit", slope=slope, intercept=intercept
                )
        return list(checks.values())
