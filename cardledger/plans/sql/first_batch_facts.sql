-- Facts after loading batch 1 alone into an empty warehouse at 2019-01-02.
WITH cards AS (
    SELECT DISTINCT user_id, card_index FROM card_register
    WHERE user_id IS NOT NULL AND card_index IS NOT NULL
),
kept AS (
    SELECT s.*, count(*) OVER (PARTITION BY s.transaction_time, s.user_id, s.card_index) AS n
    FROM staged_txns s JOIN cards c ON s.user_id = c.user_id AND s.card_index = c.card_index
    WHERE s.batch_no = 1 AND s.transaction_time IS NOT NULL
)
SELECT transaction_time, user_id, card_index, amount, use_chip, merchant_name, merchant_city, merchant_state,
       zip, mcc, err, TIMESTAMP '2019-01-02 00:00:00' AS ins_time, CAST(NULL AS TIMESTAMP) AS upd_time
FROM kept WHERE n = 1
