-- Merchants with cards that used them before the card's first fact named by a fraud dispute.
SELECT m.merchant_name, count(DISTINCT (m.user_id, m.card_index)) AS cards,
       count(DISTINCT (m.user_id, m.card_index)) FILTER (WHERE m.transaction_time < v.first_fraud) AS victims,
       victims / cards AS share
FROM loaded_facts m
LEFT JOIN (
    SELECT user_id, card_index, min(transaction_time) AS first_fraud
    FROM loaded_facts SEMI JOIN (SELECT * FROM disputes WHERE outcome = 'fraud') d
        USING (transaction_time, user_id, card_index)
    GROUP BY ALL
) v ON v.user_id = m.user_id AND v.card_index = m.card_index
WHERE m.merchant_name IS NOT NULL
GROUP BY m.merchant_name
HAVING victims > 0
