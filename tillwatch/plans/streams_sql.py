"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from tillwatch.plans.drift_sql import TRAIN_VALUES, stability_query
from tillwatch.plans.ingestion_sql import VALIDATED_CARD_LINES
from tillwatch.plans.inputs_sql import (
    PAYMENTS,
    LATEST_PREDICTIONS,
    feature_values_query,
    features_query,
)
from tillwatch.plans.serving_sql import VALID_REQUEST_VALUES, decisions_query

LOAD_RECORDS = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'valid') AS n_valid,
    count(*) FILTER (status = 'skipped') AS n_skipped, count(*) FILTER (status = 'quarantined') AS n_quarantined,
    count(*) FILTER (status = 'valid' AND numbers[31] = 1) AS n_fraud, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({VALIDATED_CARD_LINES}) GROUP BY file_name
"""

_WITHIN_MAX_LATENESS = "arrived_at <= ts + INTERVAL 48 HOUR"

CORRECTED_VELOCITY = f"""
SELECT txn_id, card_id, ts, spend_prior, count_prior FROM ({features_query(f"(FROM txns WHERE {_WITHIN_MAX_LATENESS})")})
"""

_FEATURES_ON_ARRIVAL = f"""
WITH accepted AS MATERIALIZED (FROM ({PAYMENTS}) WHERE {_WITHIN_MAX_LATENESS}), velocity AS (
    SELECT own.txn_id, coalesce(sum(past.cents), 0) / 100 AS spend_prior, count(past.cents) AS count_prior
    FROM accepted own LEFT JOIN accepted past
        ON past.card_id = own.card_id AND epoch_us(own.ts) - epoch_us(past.ts) BETWEEN 1 AND 86400000000
        AND (past.arrived_at, past.txn_id) < (own.arrived_at, own.txn_id)
    GROUP BY own.txn_id
)
SELECT *, CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount, hour(ts) AS hour,
    row_number() OVER (PARTITION BY card_id ORDER BY arrived_at, txn_id) - 1 AS txns_prior_lifetime
FROM accepted JOIN velocity USING (txn_id)
"""

DECISIONS_ON_ARRIVAL = decisions_query(
    feature_values_query(_FEATURES_ON_ARRIVAL),
    "txn_id, spend_prior, count_prior, txns_prior_lifetime",
)

TIMED_RESPONSES = f"""
SELECT *, 0.42::DOUBLE AS threshold FROM ({decisions_query(VALID_REQUEST_VALUES, "request_id, received_at")})
"""

_SERVED_DAYS = f"SELECT *, received_at::DATE AS period FROM ({VALID_REQUEST_VALUES})"

DAILY_SERVING_STABILITY = f"""
SELECT period AS day, feature, n, psi, verdict, alert FROM ({stability_query(TRAIN_VALUES, _SERVED_DAYS)})
"""

CURRENT_OUTCOMES = f"""
WITH verdicts AS (
    SELECT txn_id, is_fraud AS label, reported_at FROM label_feedback WHERE is_fraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, feedback_id DESC) = 1
)
SELECT model_name, txn_id, score, label, reported_at,
    if(score >= 0.42, if(label = 1, 'caught', 'false_block'), if(label = 1, 'missed', 'passed')) AS outcome
FROM ({LATEST_PREDICTIONS}) JOIN verdicts USING (txn_id)
"""

PERIOD_HEALTH = """
WITH calls AS (
    SELECT DISTINCT *, if(isfinite(latency_ms) AND latency_ms >= 0, latency_ms, NULL) AS timed FROM service_log
)
SELECT time_bucket(INTERVAL 5 MINUTE, called_at) AS period_start, count(*) AS n, n / 300 AS calls_per_second,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS n_failed, n_failed / n AS error_rate,
    avg(timed) AS mean_latency_ms, max(timed) AS max_latency_ms, n_failed * 20 > n AS alert
FROM calls GROUP BY period_start
"""
