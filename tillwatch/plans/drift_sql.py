"""DuckDB reference queries for the exact drift jobs."""

from tillwatch.plans.evaluation_sql import SCORE_BIN
from tillwatch.plans.inputs_sql import (
    FEATURE_NAMES,
    LEDGER_FEATURES,
    SPLIT_FEATURES,
    feature_values_query,
)
from tillwatch.plans.releases_sql import WEEKLY_RANKING
from tillwatch.plans.serving_sql import VALID_REQUEST_VALUES

TRAIN_VALUES = f"FROM ({feature_values_query(SPLIT_FEATURES)}) WHERE split = 'train'"
_TEST_VALUES = f"SELECT *, 0 AS period FROM ({feature_values_query(SPLIT_FEATURES)}) WHERE split = 'test'"


def _bin_counts(expected_sql: str, actual_sql: str) -> str:
    """Build a query for expected and actual counts per feature, decile bin and `period` of the actual sample."""
    return f"""
    WITH expected AS MATERIALIZED ({expected_sql}), sorted AS (
        SELECT feature, count(*) AS n_expected, avg(value) AS expected_mean, count(value) - 1 AS top,
            list(value ORDER BY value) FILTER (value IS NOT NULL) AS v
        FROM expected GROUP BY feature
    ), cut AS (
        SELECT feature, n_expected, expected_mean, CASE WHEN top >= 0 THEN [
            v[top * k // 10 + 1]
                + coalesce((v[top * k // 10 + 2] - v[top * k // 10 + 1]) * (top * k % 10 / 10), 0)
            FOR k IN range(1, 10)
        ] END AS edges
        FROM sorted
    ), before AS (
        SELECT feature, 1 + len([e FOR e IN edges IF e <= value]) AS bin, count(value) AS in_expected
        FROM expected JOIN cut USING (feature) GROUP BY ALL
    ), after AS (
        SELECT period, feature, 1 + len([e FOR e IN edges IF e <= value]) AS bin, count(value) AS in_actual,
            count(*) AS n_rows, sum(value) AS total
        FROM ({actual_sql}) LEFT JOIN cut USING (feature) GROUP BY ALL
    ), samples AS (
        SELECT period, feature, sum(n_rows)::BIGINT AS n, sum(total) / sum(in_actual) AS mean
        FROM after GROUP BY ALL
    )
    SELECT period, feature, n_expected, expected_mean, n, mean, edges, bin,
        coalesce(in_expected, 0) AS in_expected, coalesce(in_actual, 0) AS in_actual
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM samples) LEFT JOIN cut USING (feature)
    LEFT JOIN before USING (feature, bin) LEFT JOIN after USING (period, feature, bin)
    """


def stability_query(expected_sql: str, actual_sql: str) -> str:
    """Build a query for PSI per `period` and feature from two subqueries with `feature` and `value` columns."""
    return f"""
    SELECT period, feature, n_expected, expected_mean, n, mean,
        sum((a - e) * ln(a / e)) FILTER (edges IS NOT NULL) AS psi,
        CASE WHEN psi >= 0.25 THEN 'major shift — retrain' WHEN psi >= 0.1 THEN 'moderate shift — investigate'
            WHEN psi >= 0 THEN 'stable' END AS verdict,
        coalesce(psi > 0.25, false) AS alert
    FROM (
        SELECT *, in_expected / n_expected + 1e-6 AS e, in_actual / n + 1e-6 AS a
        FROM ({_bin_counts(expected_sql, actual_sql)})
    ) GROUP BY period, feature, n_expected, expected_mean, n, mean
    """


TRAIN_TEST_STABILITY = f"""
SELECT feature, coalesce(n_expected, 0) AS n_expected, coalesce(n, 0) AS n_actual, psi, verdict
FROM ({FEATURE_NAMES}) LEFT JOIN ({stability_query(TRAIN_VALUES, _TEST_VALUES)}) USING (feature)
"""

TRAIN_TEST_HISTOGRAMS = f"""
SELECT feature, bin::INT AS bin, edges[bin - 1] AS bin_lo, edges[bin] AS bin_hi, in_expected AS n_train,
    in_actual AS n_test
FROM ({_bin_counts(TRAIN_VALUES, _TEST_VALUES)}) WHERE edges IS NOT NULL
"""

_JANUARY = f"FROM ({feature_values_query(LEDGER_FEATURES)}) WHERE ts < '2026-02-01'"
_LATER_DAYS = f"SELECT *, ts::DATE AS period FROM ({feature_values_query(LEDGER_FEATURES)}) WHERE ts >= '2026-02-01'"

DAILY_STABILITY = f"""
SELECT period AS day, feature, n, psi, verdict, alert FROM ({stability_query(_JANUARY, _LATER_DAYS)})
"""

_SERVED_WEEKS = f"SELECT *, date_trunc('week', received_at)::DATE AS period FROM ({VALID_REQUEST_VALUES})"

WEEKLY_SERVING_STABILITY = f"""
SELECT period AS week_start, feature, n, expected_mean AS train_mean, mean AS served_mean, psi, verdict
FROM ({stability_query(TRAIN_VALUES, _SERVED_WEEKS)})
"""

_DAILY_SCORES = """
SELECT DISTINCT *, scored_at::DATE AS day FROM prediction_log WHERE score BETWEEN 0 AND 1
"""

MEAN_SCORE_DRIFT = f"""
WITH scores AS MATERIALIZED ({_DAILY_SCORES}), days AS (
    SELECT model_name, day, count(*) AS n, avg(score) AS mean_score FROM scores GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT avg(score) FROM scores
        WHERE scores.model_name = days.model_name AND days.day - scores.day BETWEEN 1 AND 30
    ) AS baseline_mean FROM days
), flagged AS (
    SELECT *, coalesce(abs(mean_score - baseline_mean) > 0.3 * baseline_mean, false) AS shifted FROM compared
)
SELECT *, 3 = (
    SELECT count(*) FROM flagged past
    WHERE past.model_name = flagged.model_name AND flagged.day - past.day BETWEEN 0 AND 2 AND past.shifted
) AS sustained FROM flagged
"""

SCORE_SHAPE_DRIFT = f"""
WITH counted AS MATERIALIZED (
    SELECT model_name, day, {SCORE_BIN} AS bin, count(*) AS size FROM ({_DAILY_SCORES}) GROUP BY ALL
), cells AS (
    SELECT *, unnest(range(1, 11))::INT AS bin FROM (SELECT DISTINCT model_name, day FROM counted)
), shares AS (
    SELECT cells.*,
        sum(if(past.bin = cells.bin AND past.day = cells.day, size, 0))::BIGINT AS n,
        n / sum(size) FILTER (past.day = cells.day) AS day_share,
        sum(if(past.bin = cells.bin, size, 0)) FILTER (past.day < cells.day)
            / sum(size) FILTER (past.day < cells.day) AS baseline_share
    FROM cells JOIN counted past ON past.model_name = cells.model_name AND cells.day - past.day BETWEEN 0 AND 30
    GROUP BY cells.model_name, cells.day, cells.bin
)
SELECT *, sum(abs(day_share - baseline_share)) OVER (PARTITION BY model_name, day) / 2 AS moved_share
FROM shares
"""

RETRAINING_DECISIONS = f"""
WITH decayed AS (
    SELECT week_start + 35 AS day, count(*) AS n FROM ({WEEKLY_RANKING}) WHERE retrain GROUP BY ALL
), days AS (
    SELECT day, max(psi) FILTER (feature != 'txns_prior_lifetime') AS max_psi
    FROM ({DAILY_STABILITY}) GROUP BY day
)
SELECT day, max_psi, coalesce(max_psi > 0.25, false) AS input_drift, coalesce(n, 0) AS n_decayed_models,
    dayofmonth(day) = 1 AS scheduled, input_drift OR scheduled OR n_decayed_models > 0 AS retrain
FROM days LEFT JOIN decayed USING (day)
"""
