-- Per month and exact city: facts, distinct cards and distinct clients.
SELECT strftime(transaction_time, '%Y-%m') AS month, merchant_city, count(*) AS txns,
       count(DISTINCT (user_id, card_index)) AS cards, count(DISTINCT user_id) AS clients
FROM loaded_facts GROUP BY ALL
