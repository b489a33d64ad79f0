-- Loaded cards with masked numbers and month-year dates, stamped 2019-02-01.
SELECT user_id, card_index, card_brand, card_type, masked AS card_number,
       make_date(CAST(split_part(expires, '/', 2) AS INT), CAST(split_part(expires, '/', 1) AS INT), 1) AS expires,
       cvv, has_chip, cards_issued, credit_limit,
       make_date(CAST(split_part(acct_open_date, '/', 2) AS INT), CAST(split_part(acct_open_date, '/', 1) AS INT), 1) AS acct_open_date,
       make_date(CAST(year_pin_last_changed AS INT), 2, 1) AS year_pin_last_changed,
       TIMESTAMP '2019-02-01 00:00:00' AS data_ins, CAST(NULL AS TIMESTAMP) AS data_upd
FROM card_rows WHERE reason IS NULL
