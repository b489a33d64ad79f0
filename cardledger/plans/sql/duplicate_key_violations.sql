-- Key values on two or more export rows, with the number of distinct full rows.
SELECT 'user_id' AS check_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS rows,
       count(DISTINCT (person, current_age, retirement_age, birth_year, birth_month, gender, address, apartment,
                       city, state, zipcode, latitude, longitude, per_capita_income_zipcode,
                       yearly_income_person, total_debt, fico_score, num_credit_cards)) AS distinct_rows
FROM cardholders WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'card_key', concat_ws('/', CAST(user_id AS VARCHAR), CAST(card_index AS VARCHAR)), count(*),
       count(DISTINCT (card_brand, card_type, card_number, expires, cvv, has_chip, cards_issued, credit_limit,
                       acct_open_date, year_pin_last_changed))
FROM card_register GROUP BY user_id, card_index HAVING count(*) > 1
UNION ALL
SELECT 'card_number', card_number, count(*),
       count(DISTINCT (user_id, card_index, card_brand, card_type, expires, cvv, has_chip, cards_issued,
                       credit_limit, acct_open_date, year_pin_last_changed))
FROM card_register WHERE card_number IS NOT NULL GROUP BY card_number HAVING count(*) > 1
