"""DuckDB reference queries for the expected output of the feature jobs."""

from tillwatch.plans.ingestion_sql import CARD_TRANSACTIONS, MERGED_LEDGER
from tillwatch.plans.inputs_sql import (
    LEDGER_FEATURES,
    PAYMENTS,
    TIMELINE,
    features_query,
)

# Self-join each payment to same-card payments from 30 days before to 1 second after, including itself.
_PAYMENT_PAIRS = f"""
SELECT own.txn_id, own.card_id, past.cents, epoch_us(own.ts) - epoch_us(past.ts) AS age,
    date_diff('second', date_trunc('second', past.ts), date_trunc('second', own.ts)) AS age_in_seconds,
    (past.arrived_at, past.txn_id) < (own.arrived_at, own.txn_id) AS had_arrived
FROM txns own JOIN ({PAYMENTS}) past
    ON past.card_id = own.card_id AND past.ts BETWEEN own.ts - INTERVAL 30 DAY AND own.ts + INTERVAL 1 SECOND
"""
_IN_LAST_DAY = "age BETWEEN 1 AND 86400e6"


def _velocity(name: str, condition: str) -> str:
    return f"""
    coalesce(sum(cents) FILTER ({condition}), 0) / 100 AS spend_{name},
    count(cents) FILTER ({condition}) AS count_{name}
    """


LABEL_FREE_FEATURES = f"""
SELECT txn_id, card_id, amount, log_amount, hour, spend_prior AS spend_prior_24h, count_prior_24h,
    txns_prior_lifetime
FROM ({LEDGER_FEATURES})
JOIN (SELECT txn_id, count(*) FILTER ({_IN_LAST_DAY}) AS count_prior_24h FROM ({_PAYMENT_PAIRS}) GROUP BY txn_id)
    USING (txn_id)
"""

CARD_FEATURES = (
    f"SELECT * EXCLUDE (card_id) FROM ({features_query(f'({CARD_TRANSACTIONS})')})"
)

FEATURE_CHANGES = f"""
SELECT txn_id, if(txn_id IN (SELECT txn_id FROM txns), 'updated', 'inserted') AS merge_action,
    * EXCLUDE (txn_id)
FROM (({features_query(f"({MERGED_LEDGER})")}) EXCEPT ({LEDGER_FEATURES}))
"""

VELOCITY_BY_WINDOW = f"""
SELECT txn_id,
    {_velocity("1h", "age BETWEEN 1 AND 3600e6")},
    {_velocity("7d", "age BETWEEN 1 AND 7 * 86400e6")},
    {_velocity("30d", "age BETWEEN 1 AND 30 * 86400e6")}
FROM ({_PAYMENT_PAIRS}) GROUP BY txn_id
"""

RISK_RULES = f"""
SELECT txn_id, quantile_cont(amount, 0.95) OVER () AS amount_cut,
    coalesce(amount > amount_cut, false) AS high_amount,
    hour < 5 OR hour > 22 AS at_night,
    txns_prior_lifetime > 5 AS busy_card,
    (4 * high_amount::INT + 2.5 * at_night::INT + 2 * busy_card::INT)::DOUBLE AS risk_signal
FROM ({LEDGER_FEATURES})
"""

TRAIN_FRAUD_HISTORY = f"""
WITH train AS (SELECT txns.* FROM txns JOIN ({TIMELINE}) USING (txn_id) WHERE split = 'train')
SELECT own.txn_id, count(past.txn_id) AS n_prior, count(*) FILTER (past.is_fraud = 1) AS n_prior_fraud,
    avg(past.is_fraud) AS prior_fraud_rate
FROM txns own LEFT JOIN train past ON past.card_id = own.card_id AND past.ts < own.ts
GROUP BY own.txn_id
"""

REPORTED_FRAUD_HISTORY = """
WITH reports AS (
    SELECT report.*, card_id, ts FROM label_feedback report JOIN txns USING (txn_id)
    WHERE report.is_fraud IN (0, 1)
), known AS (
    SELECT own.txn_id, past.is_fraud AS verdict
    FROM txns own JOIN reports past
        ON past.card_id = own.card_id AND past.ts < own.ts AND reported_at < own.ts
    QUALIFY row_number() OVER (
        PARTITION BY own.txn_id, past.txn_id ORDER BY reported_at DESC, feedback_id DESC
    ) = 1
)
SELECT txn_id, count(verdict) AS n_reported, count(*) FILTER (verdict = 1) AS n_reported_fraud,
    avg(verdict) AS reported_fraud_rate
FROM txns LEFT JOIN known USING (txn_id) GROUP BY txn_id
"""


def _audited_features_query(source: str) -> str:
    return f"""
    SELECT txn_id, [spend_prior, count_prior, txns_prior_lifetime, count(*) OVER card,
                    count(*) FILTER (is_fraud = 1) OVER card] AS audited
    FROM ({features_query(source)}) WINDOW card AS (PARTITION BY card_id)
    """


def _look_ahead_changes_query(cut: str) -> str:
    change_counts = ", ".join(
        f"count(*) FILTER (early.audited[{i}] != whole.audited[{i}])"
        for i in range(1, 6)
    )
    return f"""
    SELECT DATE '{cut}' AS cut_day, count(*) AS n_rows, [{change_counts}] AS changed
    FROM ({_audited_features_query(f"(FROM txns WHERE ts < '{cut}')")}) early JOIN whole USING (txn_id)
    """


LOOK_AHEAD_AUDIT = f"""
WITH whole AS MATERIALIZED ({_audited_features_query("txns")})
SELECT cut_day,
    unnest(['spend_prior', 'count_prior', 'txns_prior_lifetime', 'card_txn_count', 'card_fraud_count'])
        AS feature,
    n_rows, unnest(changed) AS n_changed, unnest(changed) > 0 AS leaks
FROM ({" UNION ALL ".join(map(_look_ahead_changes_query, ("2026-02-01", "2026-03-01", "2026-04-01")))})
"""

VELOCITY_PARITY = f"""
WITH forms AS (
    SELECT {_velocity("base", _IN_LAST_DAY)},
        {_velocity("seconds", "age_in_seconds BETWEEN 1 AND 86400")},
        {_velocity("closed", "age BETWEEN 0 AND 86400e6")},
        count(*) FILTER ({_IN_LAST_DAY}) AS all_rows
    FROM ({_PAYMENT_PAIRS}) GROUP BY txn_id
), compared AS (
    SELECT unnest([
        {{variant: 'whole_seconds', feature: 'spend_prior', base: spend_base, other: spend_seconds}},
        ('whole_seconds', 'count_prior', count_base, count_seconds),
        ('count_all_rows', 'spend_prior', spend_base, spend_base),
        ('count_all_rows', 'count_prior', count_base, all_rows),
        ('includes_current', 'spend_prior', spend_base, spend_closed),
        ('includes_current', 'count_prior', count_base, count_closed)
    ], recursive := true) FROM (SELECT 1) LEFT JOIN forms ON true
)
SELECT variant, feature, count(base) AS n_rows, count(*) FILTER (base != other) AS n_mismatch,
    round(max(abs(base - other)), 2) AS max_abs_diff, round(fsum(base), 2) AS base_total,
    round(fsum(other), 2) AS variant_total, n_mismatch = 0 AS agrees
FROM compared GROUP BY variant, feature
"""

ARRIVAL_SKEW = f"""
SELECT txn_id, card_id, count_prior, spend_prior, count_known, spend_known FROM (
    SELECT txn_id, card_id, {_velocity("prior", _IN_LAST_DAY)},
        {_velocity("known", f"{_IN_LAST_DAY} AND had_arrived")}
    FROM ({_PAYMENT_PAIRS}) GROUP BY txn_id, card_id
) WHERE count_known < count_prior
"""
