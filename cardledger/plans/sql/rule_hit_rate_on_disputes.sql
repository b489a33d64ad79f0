-- Per dispute outcome: disputes, matched facts, and facts each fraud rule flags (2018).
WITH d AS (
    SELECT DISTINCT ON (dispute_id) dispute_id, transaction_time, user_id, card_index, outcome
    FROM disputes WHERE outcome IN ('fraud', 'legit')
),
t AS (
    SELECT transaction_time, card_index, user_id, merchant_city FROM loaded_facts
    WHERE merchant_city <> 'ONLINE'
      AND transaction_time > TIMESTAMP '2018-01-01 00:00:00'
      AND transaction_time < TIMESTAMP '2019-01-01 00:00:00'
),
pairs AS (
    SELECT a.transaction_time AS a_time, a.user_id, a.card_index, b.transaction_time AS b_time
    FROM t a JOIN t b ON a.user_id = b.user_id AND a.card_index = b.card_index
     AND b.transaction_time BETWEEN a.transaction_time AND a.transaction_time + INTERVAL 1 DAY
     AND a.merchant_city <> b.merchant_city
),
city AS (
    SELECT DISTINCT a_time AS transaction_time, user_id, card_index FROM pairs
    UNION
    SELECT DISTINCT b_time, user_id, card_index FROM pairs
),
expired AS (
    SELECT DISTINCT t.transaction_time, t.user_id, t.card_index
    FROM t JOIN card_expiry_dates c ON t.user_id = c.user_id AND t.card_index = c.card_index
    WHERE t.transaction_time > c.expires
)
SELECT d.outcome, count(*) AS disputes, count(f.user_id) AS matched,
       count(*) FILTER (WHERE f.user_id IS NOT NULL AND c.user_id IS NOT NULL) AS hit_city,
       count(*) FILTER (WHERE f.user_id IS NOT NULL AND e.user_id IS NOT NULL) AS hit_expired
FROM d
LEFT JOIN loaded_facts f ON d.transaction_time = f.transaction_time AND d.user_id = f.user_id AND d.card_index = f.card_index
LEFT JOIN city c ON d.transaction_time = c.transaction_time AND d.user_id = c.user_id AND d.card_index = c.card_index
LEFT JOIN expired e ON d.transaction_time = e.transaction_time AND d.user_id = e.user_id AND d.card_index = e.card_index
GROUP BY d.outcome
