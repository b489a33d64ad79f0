-- Clients' uses of expired cards in 2018, and those after the printed month had ended.
SELECT user_id AS client_id, max(transaction_time) AS fraud_dt, count(*) AS uses,
       max(transaction_time) FILTER (WHERE overdue) AS overdue_dt, count(*) FILTER (WHERE overdue) AS overdue_uses
FROM (
    SELECT f.user_id, f.card_index, f.transaction_time,
           bool_or(f.transaction_time >= e.expires + INTERVAL 1 MONTH) AS overdue
    FROM loaded_facts f JOIN card_expiry_dates e ON e.user_id = f.user_id AND e.card_index = f.card_index
    WHERE f.transaction_time > e.expires AND f.merchant_city <> 'ONLINE'
      AND f.transaction_time > TIMESTAMP '2018-01-01' AND f.transaction_time < TIMESTAMP '2019-01-01'
    GROUP BY ALL
)
GROUP BY user_id
