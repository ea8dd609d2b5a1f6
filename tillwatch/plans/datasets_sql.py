"""DuckDB reference queries for the splitting and preprocessing jobs."""

from tillwatch.plans.inputs_sql import (
    FEATURE_NAMES,
    SPLIT_FEATURES,
    TIMELINE,
    feature_values_query,
)
from tillwatch.policy import FEATURES

INDEXED_SPLIT = f"""
SELECT txn_id, row_index, split,
    CASE WHEN row_index < (n * 4 // 5) * 85 // 100 THEN 'fit' WHEN split = 'train' THEN 'valid' ELSE 'test' END
        AS stage
FROM ({TIMELINE})
"""

SPLIT_SUMMARY = """
WITH numbered AS (
    SELECT ts, is_fraud, count(*) OVER () AS n,
        [row_number() OVER (ORDER BY ts, txn_id), row_number() OVER (ORDER BY arrived_at, txn_id)] AS places
    FROM txns WHERE is_fraud IN (0, 1)
), sided AS (
    SELECT ts, is_fraud, unnest(['event_time', 'arrival']) AS scheme, unnest(places) <= n * 4 // 5 AS trains
    FROM numbered
), checked AS (
    SELECT *, if(trains, ts > min(ts) FILTER (NOT trains) OVER own, ts < max(ts) FILTER (trains) OVER own)
        AS reaches_over
    FROM sided WINDOW own AS (PARTITION BY scheme)
)
SELECT scheme, if(trains, 'train', 'test') AS split, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud,
    avg(is_fraud) AS fraud_rate, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (reaches_over) AS n_overlap, n_overlap = 0 AS in_order
FROM checked GROUP BY scheme, trains
"""

EXPANDING_FOLDS = f"""
SELECT fold::INT AS fold, txn_id, if(row_index < n - (5 - fold) * (n // 6), 'train', 'valid') AS fold_role,
    is_fraud
FROM (SELECT *, unnest(range(5)) AS fold FROM ({TIMELINE}))
WHERE n >= 6 AND row_index < n - (4 - fold) * (n // 6)
"""

FOLD_CLASS_WEIGHTS = f"""
WITH classes AS (
    SELECT fold, is_fraud, count(*) AS n_class FROM ({EXPANDING_FOLDS}) WHERE fold_role = 'train' GROUP BY ALL
)
SELECT fold, is_fraud, (sum(n_class) OVER own)::BIGINT AS n_train, n_class,
    n_train / (count(*) OVER own * n_class) AS balanced_weight,
    sum(n_class * (1 - is_fraud)) OVER own / greatest(sum(n_class * is_fraud) OVER own, 1) AS pos_weight
FROM classes WINDOW own AS (PARTITION BY fold)
"""

FIRST_TRAIN_ROWS = f"""
SELECT txn_id, row_index, ts, is_fraud, {", ".join(FEATURES)}
FROM ({SPLIT_FEATURES}) WHERE split = 'train' AND row_index < 15000
"""

SCALINGS = f"""
WITH filled AS (
    SELECT feature, value, coalesce(median(value) OVER (PARTITION BY feature), 0) AS fill_value,
        coalesce(value, fill_value) AS used
    FROM ({feature_values_query(SPLIT_FEATURES)}) WHERE split = 'train'
)
SELECT feature, count(used) AS n_train, count(used) - count(value) AS n_missing,
    coalesce(max(fill_value), 0) AS fill_value, coalesce(favg(used), 0) AS center,
    if(min(used) < max(used), stddev_pop(used), 1) AS spread
FROM ({FEATURE_NAMES}) LEFT JOIN filled USING (feature) GROUP BY feature
"""

STANDARDISED_VALUES = f"""
SELECT txn_id, split, is_fraud, feature, (coalesce(value, fill_value) - center) / spread AS z
FROM ({feature_values_query(SPLIT_FEATURES)}) JOIN ({SCALINGS}) USING (feature)
"""

MODEL_MATRIX = f"""
SELECT txn_id, split, is_fraud,
    {", ".join(f"max(z) FILTER (feature = '{name}') AS z_{name}" for name in FEATURES)}
FROM ({STANDARDISED_VALUES}) GROUP BY ALL
"""
