-- Non-online 2018 uses after an expiry date of their card, once per expiry passed.
SELECT t.user_id, t.card_index, t.transaction_time, t.merchant_city, e.expires
FROM loaded_facts t JOIN card_expiry_dates e ON t.user_id = e.user_id AND t.card_index = e.card_index
WHERE t.merchant_city <> 'ONLINE'
  AND t.transaction_time > TIMESTAMP '2018-01-01 00:00:00'
  AND t.transaction_time < TIMESTAMP '2019-01-01 00:00:00'
  AND t.transaction_time > e.expires
