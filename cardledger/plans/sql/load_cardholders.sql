-- Loaded cardholders, stamped 2019-02-01.
SELECT user_id, person, current_age, retirement_age, birth_year, birth_month, gender, address, apartment,
       city, state, zipcode, latitude, longitude, per_capita_income_zipcode, yearly_income_person,
       total_debt, fico_score, num_credit_cards,
       TIMESTAMP '2019-02-01 00:00:00' AS data_ins, CAST(NULL AS TIMESTAMP) AS data_upd
FROM cardholder_lines WHERE reason IS NULL
