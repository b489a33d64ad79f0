-- Masked number and real number of every loaded card.
SELECT masked AS card_number_dpan, CAST(card_number AS DECIMAL(38, 0)) AS card_number_pan
FROM card_rows WHERE reason IS NULL
