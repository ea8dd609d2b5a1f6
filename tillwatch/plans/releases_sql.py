"""DuckDB reference queries for the label feedback and model release jobs that have exact expected output."""

from tillwatch.plans.evaluation_sql import SCORE_BIN
from tillwatch.plans.inputs_sql import LABELLED_PREDICTIONS, LATEST_PREDICTIONS

REPORT_DELAYS = """
WITH delays AS (
    SELECT (greatest(epoch_us(min(reported_at)) - epoch_us(ts), 0) // 86400000000)::INT AS delay_days
    FROM txns JOIN label_feedback report USING (txn_id) WHERE report.is_fraud = 1 GROUP BY txn_id, ts
)
SELECT DISTINCT delay_days, count(*) OVER (PARTITION BY delay_days) AS n,
    cume_dist() OVER (ORDER BY delay_days) AS share_reported
FROM delays
"""

SHADOW_AGREEMENT = f"""
WITH decided AS (
    SELECT *, score >= threshold AS flags FROM ({LATEST_PREDICTIONS}) JOIN model_releases USING (model_name)
)
SELECT shadow.model_name, shadow.scored_at::DATE AS day, shadow.incumbent, count(*) AS n,
    avg(abs(shadow.score - live.score)) AS mean_abs_diff,
    count(*) FILTER (shadow.flags AND live.flags) AS both_review,
    count(*) FILTER (shadow.flags AND NOT live.flags) AS only_new,
    count(*) FILTER (NOT shadow.flags AND live.flags) AS only_incumbent,
    count(*) FILTER (NOT shadow.flags AND NOT live.flags) AS neither
FROM decided shadow JOIN decided live ON live.txn_id = shadow.txn_id AND live.model_name = shadow.incumbent
GROUP BY ALL
"""

BACKTESTED_THRESHOLDS = f"""
WITH sided AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY ts, txn_id)
        <= count(*) OVER (PARTITION BY model_name) * 4 // 5 AS tunes
    FROM ({LABELLED_PREDICTIONS})
), priced AS (
    SELECT model_name, score AS threshold, count(*) OVER own AS n_tune,
        500 * (sum(label) OVER own - sum(label) OVER flagged) + 5 * sum(1 - label) OVER flagged AS price
    FROM sided WHERE tunes
    WINDOW own AS (PARTITION BY model_name), flagged AS (PARTITION BY model_name ORDER BY score DESC)
), chosen AS (
    FROM priced QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY price, threshold) = 1
), decided AS (
    SELECT model_name, n_tune, chosen.threshold, label, score >= chosen.threshold AS flags,
        score >= model_releases.threshold AS release_flags
    FROM sided JOIN chosen USING (model_name) JOIN model_releases USING (model_name) WHERE NOT tunes
)
SELECT model_name, n_tune, count(*) AS n_test, threshold,
    sum(if(flags, 5 * (1 - label), 500 * label))::DOUBLE AS cost,
    coalesce(avg(label) FILTER (flags), 0) AS precision,
    coalesce(avg(flags::INT) FILTER (label = 1), 0) AS recall,
    sum(if(release_flags, 5 * (1 - label), 500 * label))::DOUBLE AS release_cost
FROM decided GROUP BY model_name, n_tune, threshold
"""

_BY_WEEK = f"SELECT *, date_trunc('week', ts)::DATE AS week_start FROM ({LABELLED_PREDICTIONS})"

WEEKLY_RANKING = f"""
WITH judged AS MATERIALIZED ({_BY_WEEK}), pooled AS (
    SELECT weeks.*, label, score, judged.week_start = weeks.week_start AS is_own
    FROM (SELECT DISTINCT model_name, week_start FROM judged) weeks JOIN judged
        ON judged.model_name = weeks.model_name AND weeks.week_start - judged.week_start BETWEEN 0 AND 21
), ranked AS (
    SELECT *, avg(label) FILTER (is_own) OVER flagged AS own_precision, avg(label) OVER flagged AS precision
    FROM pooled WINDOW flagged AS (PARTITION BY model_name, week_start ORDER BY score DESC)
)
SELECT model_name, week_start, count(*) FILTER (is_own) AS n, count(*) FILTER (is_own AND label = 1) AS n_fraud,
    avg(own_precision) FILTER (is_own AND label = 1) AS pr_auc,
    avg(precision) FILTER (label = 1) AS rolling_pr_auc, baseline_pr_auc,
    coalesce(rolling_pr_auc < 0.8 * baseline_pr_auc, false) AS retrain
FROM ranked JOIN model_releases USING (model_name) GROUP BY model_name, week_start, baseline_pr_auc
"""

WEEKLY_RELIABILITY = f"""
WITH binned AS (
    SELECT *, avg(score - label) OVER (PARTITION BY model_name, week_start, bin) AS bin_gap
    FROM (SELECT *, {SCORE_BIN} AS bin FROM ({_BY_WEEK}))
)
SELECT model_name, week_start, count(*) AS n, avg(score) AS mean_score, avg(label) AS observed_rate,
    avg((label - score) ** 2) AS brier, avg(abs(bin_gap)) AS calibration_error,
    brier > 1.2 * baseline_brier AS recalibrate
FROM binned JOIN model_releases USING (model_name) GROUP BY model_name, week_start, baseline_brier
"""
