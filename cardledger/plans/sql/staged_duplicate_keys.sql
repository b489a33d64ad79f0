-- KEYs repeated within a staged batch, with the number of distinct payloads among the copies.
SELECT CAST(batch_no AS INT) AS batch_no, transaction_time, user_id, card_index, count(*) AS rows,
       count(DISTINCT (amount, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, err)) AS payloads
FROM staged_txns
WHERE transaction_time IS NOT NULL AND user_id IS NOT NULL AND card_index IS NOT NULL
GROUP BY batch_no, transaction_time, user_id, card_index
HAVING count(*) > 1
