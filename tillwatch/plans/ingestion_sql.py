"""DuckDB reference queries for the expected output of the ingestion jobs."""

_MEASURES = ", ".join(f"numbers[{i + 1}] AS v{i}" for i in range(1, 29))

VALIDATED_CARD_LINES = r"""
WITH fields AS (
    SELECT *, [trim(regexp_replace(trim(f), '^"(.*)"$', '\1')) FOR f IN string_split(line_text, ',')] AS texts
    FROM card_file
), typed AS (
    SELECT *, [try_cast(f AS DOUBLE) FOR f IN texts] AS numbers,
        list_bool_and([
            f = '' OR (regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                       AND coalesce(isfinite(try_cast(f AS DOUBLE)), false))
            FOR f IN texts
        ]) AS all_numbers
    FROM fields
), graded AS (
    SELECT line_id, file_name, numbers, CASE
        WHEN regexp_full_match(line_text, '\s*') OR texts[1] = 'Time' THEN 'skipped'
        WHEN len(texts) = 31 AND all_numbers AND numbers[1] BETWEEN 0 AND 1e9 AND numbers[31] IN (0, 1)
            THEN 'valid'
        ELSE 'quarantined' END AS status
    FROM typed
)
SELECT *, CASE WHEN status = 'valid'
    THEN TIMESTAMP '2026-01-01' + to_microseconds(round(numbers[1] * 1e6)::BIGINT) END AS ts
FROM graded
"""

CARD_TRANSACTIONS = f"""
SELECT line_id AS txn_id, 0::BIGINT AS card_id, ts, numbers[30] AS amount, numbers[31]::INT AS is_fraud,
    {_MEASURES}
FROM ({VALIDATED_CARD_LINES}) WHERE status = 'valid'
"""

TRANSACTIONS_BY_PREFERENCE = f"""
SELECT true AS prefer_file, txn_id, 'card_file' AS data_source, card_id, ts, amount, is_fraud
FROM ({CARD_TRANSACTIONS})
UNION ALL
SELECT true, txn_id, 'ledger', card_id, ts, amount, is_fraud FROM txns WHERE NOT EXISTS (FROM card_file)
UNION ALL
SELECT false, txn_id, 'ledger', card_id, ts, amount, is_fraud FROM txns
"""

MERGED_LEDGER = """
WITH winners AS (
    SELECT txn_id, card_id, ts, amount, is_fraud, arrived_at FROM txn_feed
    WHERE txn_id IS NOT NULL AND card_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at DESC, delivery_id DESC) = 1
)
SELECT *, if(txn_id IN (SELECT txn_id FROM txns), 'updated', 'inserted') AS merge_action FROM winners
UNION ALL
SELECT txn_id, card_id, ts, amount, is_fraud, arrived_at, 'kept' FROM txns ANTI JOIN winners USING (txn_id)
"""
