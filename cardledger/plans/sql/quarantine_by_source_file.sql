-- Per landed file: quarantined rows, their KEYs, and KEYs whose copies differ in payload.
WITH cards AS (
    SELECT DISTINCT user_id, card_index FROM card_register
    WHERE user_id IS NOT NULL AND card_index IS NOT NULL
),
kept AS (
    SELECT s.*, count(*) OVER (PARTITION BY s.batch_no, s.transaction_time, s.user_id, s.card_index) AS n
    FROM staged_txns s JOIN cards c ON s.user_id = c.user_id AND s.card_index = c.card_index
    WHERE s.transaction_time IS NOT NULL
),
q AS (SELECT * FROM kept WHERE n > 1),
conflicts AS (
    SELECT batch_no, transaction_time, user_id, card_index,
           count(DISTINCT (amount, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, err)) > 1 AS conflict
    FROM q GROUP BY ALL
)
SELECT source_file, CAST(batch_no AS INT) AS batch_no, count(*) AS quarantined,
       count(DISTINCT (transaction_time, user_id, card_index)) AS keys,
       count(DISTINCT CASE WHEN conflict THEN (transaction_time, user_id, card_index) END) AS conflicting_keys
FROM q JOIN conflicts USING (batch_no, transaction_time, user_id, card_index)
GROUP BY source_file, batch_no
