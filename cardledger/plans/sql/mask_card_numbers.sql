-- Each distinct card number as written with its masked form.
SELECT DISTINCT card_number, CASE WHEN length(card_number) <= 6 THEN card_number WHEN length(card_number) < 16 THEN replace(card_number, substr(card_number, 7, 5), 'XXXXX') ELSE replace(card_number, substr(card_number, 7, 6), 'XXXXXX') END AS masked
FROM card_register WHERE card_number IS NOT NULL
