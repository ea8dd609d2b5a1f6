"""DuckDB reference queries for the shared job inputs. Historical features use plain self-joins."""

from tillwatch.policy import FEATURES

FEATURE_NAMES = f"SELECT unnest({list(FEATURES)}) AS feature"


def _finite_payments_query(source: str) -> str:
    return f"""
    SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount),
        round(if(isfinite(amount), amount, NULL) * 100)::BIGINT AS cents
    FROM {source}
    """


def features_query(source: str) -> str:
    """Build the feature table query for `source`, which is a table name or a parenthesised subquery."""
    return f"""
    WITH payments AS MATERIALIZED ({_finite_payments_query(source)}), velocity AS (
        SELECT own.txn_id, coalesce(sum(past.cents), 0) / 100 AS spend_prior, count(past.cents) AS count_prior
        FROM payments own LEFT JOIN payments past
            ON past.card_id = own.card_id AND epoch_us(own.ts) - epoch_us(past.ts) BETWEEN 1 AND 86400000000
        GROUP BY own.txn_id
    )
    SELECT txn_id, card_id, ts, is_fraud, amount, CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
        hour(ts)::INT AS hour, spend_prior, count_prior,
        row_number() OVER (PARTITION BY card_id ORDER BY ts, txn_id) - 1 AS txns_prior_lifetime
    FROM payments JOIN velocity USING (txn_id)
    """


def feature_values_query(source: str) -> str:
    """Build a query that unpivots the features of the `source` query into `feature` and `value` columns."""
    return f"""
    SELECT *, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS value
    FROM ({source})
    """


PAYMENTS = _finite_payments_query("txns")

LEDGER_FEATURES = features_query("txns")

TIMELINE = """
SELECT txn_id, is_fraud, row_number() OVER (ORDER BY ts, txn_id) - 1 AS row_index, count(*) OVER () AS n,
    if(row_index < n * 4 // 5, 'train', 'test') AS split
FROM txns WHERE is_fraud IN (0, 1)
"""

SPLIT_FEATURES = f"""
SELECT features.*, row_index, split FROM ({LEDGER_FEATURES}) features JOIN ({TIMELINE}) USING (txn_id)
"""

HOLDOUT_MODELS = "SELECT unnest(['score_a', 'score_b']) AS model"

HOLDOUT_SCORES = """
SELECT * FROM (
    SELECT 'score_a' AS model, y, score_a AS score FROM holdout_scores
    UNION ALL SELECT 'score_b', y, score_b FROM holdout_scores
) WHERE y IN (0, 1) AND score BETWEEN 0 AND 1
"""

CURRENT_LABELS = """
WITH verdicts AS (
    SELECT txn_id, is_fraud AS verdict FROM label_feedback
    WHERE is_fraud IN (0, 1) AND reported_at <= TIMESTAMP '2026-05-01'
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, feedback_id DESC) = 1
)
SELECT txn_id, ts, coalesce(verdict, if(is_fraud IN (0, 1), is_fraud, NULL)) AS label,
    CASE WHEN verdict IS NOT NULL THEN 'feedback' WHEN is_fraud IN (0, 1) THEN 'ledger' ELSE 'none' END
        AS label_source,
    coalesce(is_fraud IN (0, 1) AND verdict != is_fraud, false) AS overturned,
    ts + INTERVAL 28 DAY <= TIMESTAMP '2026-05-01' AS mature
FROM txns LEFT JOIN verdicts USING (txn_id)
"""

LATEST_PREDICTIONS = """
SELECT * FROM prediction_log WHERE txn_id IS NOT NULL AND score BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY model_name, txn_id ORDER BY scored_at DESC, score DESC) = 1
"""

LABELLED_PREDICTIONS = f"""
SELECT model_name, txn_id, ts, score, label
FROM ({LATEST_PREDICTIONS}) JOIN ({CURRENT_LABELS}) USING (txn_id) JOIN model_releases USING (model_name)
WHERE mature AND label IS NOT NULL
"""
