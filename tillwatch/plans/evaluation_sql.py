"""DuckDB reference queries for the exact evaluation jobs."""

from tillwatch.plans.inputs_sql import HOLDOUT_MODELS, HOLDOUT_SCORES, TIMELINE

_RATES = """
coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
(500 * fn + 5 * fp)::DOUBLE AS cost
"""

_OPERATING_POINTS = f"""
SELECT *, {_RATES} FROM (
    SELECT DISTINCT model, score AS threshold,
        count(*) FILTER (y = 1) OVER flagged AS tp, count(*) FILTER (y = 0) OVER flagged AS fp,
        count(*) FILTER (y = 1) OVER own - tp AS fn, count(*) FILTER (y = 0) OVER own - fp AS tn
    FROM ({HOLDOUT_SCORES})
    WINDOW own AS (PARTITION BY model), flagged AS (PARTITION BY model ORDER BY score DESC)
)
"""

RANKING_METRICS = f"""
WITH ranked AS (
    SELECT *, avg(y) OVER (PARTITION BY model ORDER BY score DESC) AS precision,
        (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank
    FROM ({HOLDOUT_SCORES}) WINDOW upward AS (PARTITION BY model ORDER BY score)
)
SELECT model, count(y) AS n, count(*) FILTER (y = 1) AS n_fraud, avg(precision) FILTER (y = 1) AS pr_auc,
    (avg(mean_rank) FILTER (y = 1) - (n_fraud + 1) / 2) / nullif(n - n_fraud, 0) AS roc_auc,
    avg((y - score) ** 2) AS brier
FROM ({HOLDOUT_MODELS}) LEFT JOIN ranked USING (model) GROUP BY model
"""

PR_AREAS = f"""
WITH segments AS (
    SELECT model, precision, recall - lag(recall, 1, 0) OVER downward AS gain,
        lag(precision, 1, precision) OVER downward AS last_precision,
        lag(tp, 1, 0) OVER downward AS tp0, lag(tp + fp, 1, 0) OVER downward AS n0, tp AS tp1, tp + fp AS n1
    FROM ({_OPERATING_POINTS}) WHERE tp + fn > 0 WINDOW downward AS (PARTITION BY model ORDER BY threshold DESC)
), areas AS (
    SELECT model, [
        sum(gain * precision),
        sum(gain * (precision + last_precision) / 2),
        sum(gain * CASE WHEN n0 = 0 THEN precision
            ELSE (tp1 - tp0) / (n1 - n0) + (tp0 * n1 - tp1 * n0) / (n1 - n0) ** 2 * ln(n1 / n0) END)
    ] AS areas
    FROM segments GROUP BY model
)
SELECT model, unnest(['step', 'trapezoid', 'interpolated']) AS method, unnest(areas) AS area
FROM ({HOLDOUT_MODELS}) LEFT JOIN areas USING (model)
"""

COSTS_BY_THRESHOLD = (
    f"SELECT * EXCLUDE (model) FROM ({_OPERATING_POINTS}) WHERE model = 'score_a'"
)

MIN_COST_THRESHOLDS = f"""
SELECT model, threshold, fn, fp, cost, precision, recall FROM ({_OPERATING_POINTS})
QUALIFY row_number() OVER (PARTITION BY model ORDER BY cost, threshold) = 1
"""

CONFUSION_MATRICES = f"""
SELECT *, {_RATES} FROM (
    SELECT model, threshold,
        count(*) FILTER (y = 1 AND score >= threshold) AS tp,
        count(*) FILTER (y = 0 AND score >= threshold) AS fp,
        count(*) FILTER (y = 1 AND score < threshold) AS fn,
        count(*) FILTER (y = 0 AND score < threshold) AS tn
    FROM (SELECT model, unnest([0.42, 0.5]::DOUBLE[]) AS threshold FROM ({HOLDOUT_MODELS}))
    LEFT JOIN ({HOLDOUT_SCORES}) USING (model)
    GROUP BY model, threshold
)
"""

ALWAYS_NEGATIVE_BASELINE = f"""
SELECT count(*) AS n_test, count(*) FILTER (is_fraud = 1) AS n_fraud, avg(is_fraud) AS pr_auc,
    1 - pr_auc AS accuracy, (500 * n_fraud)::DOUBLE AS cost
FROM ({TIMELINE}) WHERE split = 'test'
"""

SCORE_BIN = "(1 + len([k FOR k IN range(1, 10) IF score > k / 10]))::INT"

RELIABILITY = f"""
SELECT bin, (bin - 1) / 10 AS bin_lo, bin / 10 AS bin_hi, count(*) AS n, avg(score) AS mean_score,
    avg(y) AS observed_rate
FROM (SELECT *, {SCORE_BIN} AS bin FROM ({HOLDOUT_SCORES}) WHERE model = 'score_a') GROUP BY bin
"""
