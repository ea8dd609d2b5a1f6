"""DuckDB reference queries for the expected output of the validation and scoring jobs."""

from tillwatch.plans.inputs_sql import LEDGER_FEATURES, feature_values_query
from tillwatch.policy import FEATURES

_REQUESTS = r"""
SELECT DISTINCT request_id, received_at,
    if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS object
FROM score_requests
"""

_REQUEST_FIELDS = rf"""
WITH requests AS ({_REQUESTS}), sent AS (
    SELECT request_id, received_at, feature,
        list_reverse(json_extract_string(object, '$.*'))[list_position(list_reverse(json_keys(object)), feature)]
            AS text
    FROM (SELECT *, unnest({list(FEATURES)}) AS feature FROM requests WHERE object IS NOT NULL)
)
SELECT request_id, received_at, feature, try_cast(text AS DOUBLE) AS value, CASE
    WHEN text IS NULL THEN 'missing'
    WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        OR NOT coalesce(isfinite(value), false) THEN 'not_a_number'
    WHEN feature IN ('hour', 'txns_prior_lifetime') AND value != floor(value) THEN 'not_whole' END AS problem
FROM sent
UNION ALL
SELECT request_id, received_at, 'body', NULL, 'malformed' FROM requests WHERE object IS NULL
"""

REQUEST_PROBLEMS = f"""
SELECT request_id, feature AS field, problem FROM ({_REQUEST_FIELDS}) WHERE problem IS NOT NULL
"""

VALID_REQUEST_VALUES = f"""
SELECT request_id, received_at, feature, value FROM ({_REQUEST_FIELDS})
QUALIFY count(problem) OVER (PARTITION BY request_id) = 0
"""


def decisions_query(values_query: str, key_columns: str) -> str:
    """Build a query that scores `feature`/`value` rows with the saved model, grouped by `key_columns`."""
    return f"""
    SELECT {key_columns}, 1 / (1 + exp(least(-z, 709))) AS fraud_probability,
        if(fraud_probability >= 0.42, 'review', 'approve') AS decision
    FROM (
        SELECT {key_columns}, coalesce(sum(weight * (coalesce(value, fill_value) - center) / spread), 0) + (
            SELECT coalesce(sum(weight * (fill_value - center) / spread), 0)
            FROM saved_model WHERE term NOT IN {FEATURES}
        ) AS z
        FROM ({values_query}) LEFT JOIN saved_model ON term = feature GROUP BY {key_columns}
    )
    """


RESPONSES = f"SELECT *, 0.42::DOUBLE AS threshold FROM ({decisions_query(VALID_REQUEST_VALUES, 'request_id')})"

LEDGER_DECISIONS = decisions_query(
    feature_values_query(LEDGER_FEATURES), "txn_id, card_id, ts"
)
