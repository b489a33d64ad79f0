-- Exact distinct cards per day and exact city (the estimate's target).
SELECT CAST(transaction_time AS DATE) AS day, merchant_city, count(DISTINCT (user_id, card_index)) AS cards_est
FROM loaded_facts GROUP BY ALL
