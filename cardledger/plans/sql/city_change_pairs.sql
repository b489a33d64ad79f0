-- Every same-card pair of uses in different cities within 24 hours, 2018-03-10 to 2018-03-12.
WITH t AS (
    SELECT transaction_time, card_index, user_id, merchant_city FROM loaded_facts
    WHERE merchant_city <> 'ONLINE'
      AND transaction_time > TIMESTAMP '2018-03-10 00:00:00'
      AND transaction_time < TIMESTAMP '2018-03-12 00:00:00'
)
SELECT a.user_id, a.card_index, a.transaction_time AS anchor_time, a.merchant_city AS anchor_city,
       b.transaction_time AS partner_time, b.merchant_city AS partner_city
FROM t a JOIN t b ON a.user_id = b.user_id AND a.card_index = b.card_index
 AND b.transaction_time BETWEEN a.transaction_time AND a.transaction_time + INTERVAL 1 DAY
 AND a.merchant_city <> b.merchant_city
