-- Label-free, point-in-time features over any table or view named txns(txn_id, card_id, ts, amount).
--
-- Velocity is a difference of running sums, so no row is ever joined to its history. A quiet card needs
-- just one window. A busy card must not fill one task: its payments are summed into parts, by instant
-- and by range of txn_id. A part enters the 24-hour window at its own time and leaves it a day later.
-- The running sums of those moves restart every minute, and the totals of earlier minutes are added back.
WITH busy_cards AS (
    -- Each holds more than one in 100,000 rows, so there are fewer than 100,000 to broadcast.
    SELECT card_id, max(txn_id) DIV 4096 - min(txn_id) DIV 4096 + 1 AS ids_per_range
    FROM txns
    GROUP BY card_id
    HAVING count(*) > greatest(2000, (SELECT count(*) FROM txns) / 100000)
),
payments AS (
    SELECT /*+ BROADCAST(busy_cards) */
        txns.txn_id,
        txns.card_id,
        hour(txns.ts) AS hour,
        CAST(CAST(txns.ts - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6)) * 1000000 AS BIGINT) AS paid_at,
        IF(abs(txns.amount) < DOUBLE('infinity'), DOUBLE(txns.amount), NULL) AS paid,
        -- Whole cents add up exactly. The bulk of an absurd amount is kept apart, lest it overflow them.
        IF(abs(paid) < 4294967296, 0, paid - paid % 4294967296) AS bulk,
        CAST(rint((paid - bulk) * 100) AS BIGINT) AS cents,
        ids_per_range
    FROM txns
    LEFT JOIN busy_cards ON busy_cards.card_id = txns.card_id
),
quiet AS (
    SELECT
        txn_id,
        card_id,
        paid,
        hour,
        coalesce(sum(bulk) OVER earlier, 0) - coalesce(sum(bulk) OVER expired, 0) AS bulk_prior,
        coalesce(sum(cents) OVER earlier, 0) - coalesce(sum(cents) OVER expired, 0) AS cents_prior,
        count(*) OVER earlier - count(*) OVER expired AS count_prior,
        n_before
    FROM (
        SELECT *, BIGINT(row_number() OVER (PARTITION BY card_id ORDER BY paid_at, txn_id)) - 1 AS n_before
        FROM payments
        WHERE ids_per_range IS NULL
    )
    WINDOW
        earlier AS (PARTITION BY card_id ORDER BY paid_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        expired AS (PARTITION BY card_id ORDER BY paid_at RANGE BETWEEN UNBOUNDED PRECEDING AND 86400000001 PRECEDING)
),
busy_payments AS (
    SELECT *, txn_id DIV ids_per_range AS id_range FROM payments WHERE ids_per_range IS NOT NULL
),
moves AS (
    SELECT *, paid_at + IF(direction = 1, 0, 86400000000) AS moved_at, moved_at DIV 60000000 AS minute
    FROM (
        SELECT card_id, paid_at, id_range, sum(bulk) AS bulk, sum(cents) AS cents, count(*) AS n
        FROM busy_payments
        GROUP BY card_id, paid_at, id_range
    )
    LATERAL VIEW explode(array(1, -1)) AS direction
),
earlier_minutes AS (
    SELECT
        card_id,
        minute,
        sum(sum(direction * bulk)) OVER before AS carried_bulk,
        sum(sum(direction * cents)) OVER before AS carried_cents,
        sum(sum(direction * n)) OVER before AS carried_count,
        sum(sum(greatest(direction, 0) * n)) OVER before AS carried_entries
    FROM moves
    GROUP BY card_id, minute
    WINDOW before AS (PARTITION BY card_id ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
parts AS (
    SELECT
        card_id,
        paid_at,
        id_range,
        direction,
        coalesce(carried_entries, 0) + coalesce(sum(greatest(direction, 0) * n) OVER in_turn, 0) AS n_before_part,
        coalesce(carried_bulk, 0) + coalesce(sum(direction * bulk) OVER strictly_before, 0) AS bulk_prior,
        coalesce(carried_cents, 0) + coalesce(sum(direction * cents) OVER strictly_before, 0) AS cents_prior,
        coalesce(carried_count, 0) + coalesce(sum(direction * n) OVER strictly_before, 0) AS count_prior
    FROM moves
    LEFT JOIN earlier_minutes USING (card_id, minute)
    WINDOW
        in_turn AS (
            PARTITION BY card_id, minute ORDER BY moved_at, id_range
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        strictly_before AS (
            PARTITION BY card_id, minute ORDER BY moved_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
),
busy AS (
    SELECT
        txn_id,
        card_id,
        paid,
        hour,
        bulk_prior,
        cents_prior,
        count_prior,
        n_before_part + row_number() OVER (PARTITION BY card_id, paid_at, id_range ORDER BY txn_id) - 1 AS n_before
    FROM busy_payments
    JOIN parts USING (card_id, paid_at, id_range)
    WHERE direction = 1
)
SELECT
    txn_id,
    card_id,
    paid AS amount,
    log1p(paid) AS log_amount,
    hour,
    bulk_prior + cents_prior / 100 AS spend_prior_24h,
    count_prior AS count_prior_24h,
    n_before AS txns_prior_lifetime
FROM (SELECT * FROM quiet UNION ALL SELECT * FROM busy)
