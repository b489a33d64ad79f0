-- Non-lost staged rows whose KEY occurs more than once in their batch.
WITH cards AS (
    SELECT DISTINCT user_id, card_index FROM card_register
    WHERE user_id IS NOT NULL AND card_index IS NOT NULL
),
kept AS (
    SELECT s.*, count(*) OVER (PARTITION BY s.batch_no, s.transaction_time, s.user_id, s.card_index) AS n
    FROM staged_txns s JOIN cards c ON s.user_id = c.user_id AND s.card_index = c.card_index
    WHERE s.transaction_time IS NOT NULL
)
SELECT CAST(batch_no AS INT) AS batch_no, transaction_time, user_id, card_index, amount, use_chip,
       merchant_name, merchant_city, merchant_state, zip, mcc, err
FROM kept WHERE n > 1
