"""DuckDB reference query for the training run comparison."""

RANKED_RUNS = r"""
WITH standing AS (
    SELECT run_id, entry_kind, entry_key, entry_value AS text,
        if(regexp_full_match(text, '\d{1,18}'), try_cast(text AS BIGINT), NULL) AS whole,
        if(regexp_full_match(text, '\d+\.?\d*|\.\d+') AND try_cast(text AS DOUBLE) <= 1,
           try_cast(text AS DOUBLE), NULL) AS share
    FROM run_log WHERE entry_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, entry_kind, entry_key ORDER BY logged_at DESC, entry_value DESC
    ) = 1
), runs AS (
    SELECT run_id,
        max(text) FILTER (entry_kind = 'param' AND entry_key = 'data_source') AS data_source,
        max(whole) FILTER (entry_kind = 'param' AND entry_key = 'n_train') AS n_train,
        max(share) FILTER (entry_kind = 'metric' AND entry_key = 'logistic_pr_auc') AS logistic_pr_auc,
        max(share) FILTER (entry_kind = 'metric' AND entry_key = 'gbm_pr_auc') AS gbm_pr_auc,
        greatest(logistic_pr_auc, gbm_pr_auc) AS best_pr_auc
    FROM standing GROUP BY run_id
)
SELECT run_id, started_at, data_source, n_train, logistic_pr_auc, gbm_pr_auc,
    CASE best_pr_auc WHEN logistic_pr_auc THEN 'logistic' WHEN gbm_pr_auc THEN 'gbm' END AS best_model,
    best_pr_auc, if(best_pr_auc IS NULL, NULL, rank() OVER (ORDER BY best_pr_auc DESC NULLS LAST)) AS run_rank
FROM (SELECT run_id, min(logged_at) AS started_at FROM run_log GROUP BY run_id) LEFT JOIN runs USING (run_id)
"""
