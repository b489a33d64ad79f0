-- Masked values shared by different all-digit card numbers.
WITH d AS (
    SELECT user_id, card_index, card_number, CASE WHEN length(card_number) <= 6 THEN card_number WHEN length(card_number) < 16 THEN replace(card_number, substr(card_number, 7, 5), 'XXXXX') ELSE replace(card_number, substr(card_number, 7, 6), 'XXXXXX') END AS masked
    FROM card_register WHERE regexp_full_match(card_number, '[0-9]+')
)
SELECT masked, count(DISTINCT card_number) AS numbers, count(DISTINCT (user_id, card_index)) AS cards
FROM d GROUP BY masked HAVING count(DISTINCT card_number) > 1
