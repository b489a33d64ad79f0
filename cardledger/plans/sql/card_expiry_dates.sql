-- Distinct parsed expiry dates per card of the card register.
SELECT DISTINCT user_id, card_index,
       make_date(CAST(split_part(expires, '/', 2) AS INT), CAST(split_part(expires, '/', 1) AS INT), 1) AS expires
FROM card_register
WHERE regexp_full_match(expires, '(0?[1-9]|1[0-2])/[0-9]{4}') AND split_part(expires, '/', 2) <> '0000'
