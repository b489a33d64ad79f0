-- Text values longer than the warehouse column limits.
SELECT DISTINCT * FROM (
SELECT DISTINCT 'staged_txns' AS table_name, 'merchant_city' AS column_name, concat_ws('#', source_file, CAST(id AS VARCHAR)) AS row_ref, CAST(length(merchant_city) AS INT) AS length FROM staged_txns WHERE length(merchant_city) > 40
UNION ALL
SELECT DISTINCT 'staged_txns' AS table_name, 'merchant_state' AS column_name, concat_ws('#', source_file, CAST(id AS VARCHAR)) AS row_ref, CAST(length(merchant_state) AS INT) AS length FROM staged_txns WHERE length(merchant_state) > 40
UNION ALL
SELECT DISTINCT 'staged_txns' AS table_name, 'use_chip' AS column_name, concat_ws('#', source_file, CAST(id AS VARCHAR)) AS row_ref, CAST(length(use_chip) AS INT) AS length FROM staged_txns WHERE length(use_chip) > 100
UNION ALL
SELECT DISTINCT 'staged_txns' AS table_name, 'err' AS column_name, concat_ws('#', source_file, CAST(id AS VARCHAR)) AS row_ref, CAST(length(err) AS INT) AS length FROM staged_txns WHERE length(err) > 100
UNION ALL
SELECT DISTINCT 'cardholders' AS table_name, 'person' AS column_name, concat_ws('#', source_file, CAST(line_no AS VARCHAR)) AS row_ref, CAST(length(person) AS INT) AS length FROM cardholders WHERE length(person) > 100
UNION ALL
SELECT DISTINCT 'cardholders' AS table_name, 'gender' AS column_name, concat_ws('#', source_file, CAST(line_no AS VARCHAR)) AS row_ref, CAST(length(gender) AS INT) AS length FROM cardholders WHERE length(gender) > 100
UNION ALL
SELECT DISTINCT 'cardholders' AS table_name, 'address' AS column_name, concat_ws('#', source_file, CAST(line_no AS VARCHAR)) AS row_ref, CAST(length(address) AS INT) AS length FROM cardholders WHERE length(address) > 100
UNION ALL
SELECT DISTINCT 'cardholders' AS table_name, 'city' AS column_name, concat_ws('#', source_file, CAST(line_no AS VARCHAR)) AS row_ref, CAST(length(city) AS INT) AS length FROM cardholders WHERE length(city) > 100
UNION ALL
SELECT DISTINCT 'cardholders' AS table_name, 'state' AS column_name, concat_ws('#', source_file, CAST(line_no AS VARCHAR)) AS row_ref, CAST(length(state) AS INT) AS length FROM cardholders WHERE length(state) > 100
UNION ALL
SELECT DISTINCT 'cardholders' AS table_name, 'per_capita_income_zipcode' AS column_name, concat_ws('#', source_file, CAST(line_no AS VARCHAR)) AS row_ref, CAST(length(per_capita_income_zipcode) AS INT) AS length FROM cardholders WHERE length(per_capita_income_zipcode) > 100
UNION ALL
SELECT DISTINCT 'cardholders' AS table_name, 'yearly_income_person' AS column_name, concat_ws('#', source_file, CAST(line_no AS VARCHAR)) AS row_ref, CAST(length(yearly_income_person) AS INT) AS length FROM cardholders WHERE length(yearly_income_person) > 100
UNION ALL
SELECT DISTINCT 'cardholders' AS table_name, 'total_debt' AS column_name, concat_ws('#', source_file, CAST(line_no AS VARCHAR)) AS row_ref, CAST(length(total_debt) AS INT) AS length FROM cardholders WHERE length(total_debt) > 100
UNION ALL
SELECT DISTINCT 'card_register' AS table_name, 'card_brand' AS column_name, concat_ws('/', CAST(user_id AS VARCHAR), CAST(card_index AS VARCHAR)) AS row_ref, CAST(length(card_brand) AS INT) AS length FROM card_register WHERE length(card_brand) > 100
UNION ALL
SELECT DISTINCT 'card_register' AS table_name, 'card_type' AS column_name, concat_ws('/', CAST(user_id AS VARCHAR), CAST(card_index AS VARCHAR)) AS row_ref, CAST(length(card_type) AS INT) AS length FROM card_register WHERE length(card_type) > 100
UNION ALL
SELECT DISTINCT 'card_register' AS table_name, 'card_number' AS column_name, concat_ws('/', CAST(user_id AS VARCHAR), CAST(card_index AS VARCHAR)) AS row_ref, CAST(length(card_number) AS INT) AS length FROM card_register WHERE length(card_number) > 20
UNION ALL
SELECT DISTINCT 'card_register' AS table_name, 'expires' AS column_name, concat_ws('/', CAST(user_id AS VARCHAR), CAST(card_index AS VARCHAR)) AS row_ref, CAST(length(expires) AS INT) AS length FROM card_register WHERE length(expires) > 100
UNION ALL
SELECT DISTINCT 'card_register' AS table_name, 'has_chip' AS column_name, concat_ws('/', CAST(user_id AS VARCHAR), CAST(card_index AS VARCHAR)) AS row_ref, CAST(length(has_chip) AS INT) AS length FROM card_register WHERE length(has_chip) > 100
UNION ALL
SELECT DISTINCT 'card_register' AS table_name, 'credit_limit' AS column_name, concat_ws('/', CAST(user_id AS VARCHAR), CAST(card_index AS VARCHAR)) AS row_ref, CAST(length(credit_limit) AS INT) AS length FROM card_register WHERE length(credit_limit) > 100
UNION ALL
SELECT DISTINCT 'card_register' AS table_name, 'acct_open_date' AS column_name, concat_ws('/', CAST(user_id AS VARCHAR), CAST(card_index AS VARCHAR)) AS row_ref, CAST(length(acct_open_date) AS INT) AS length FROM card_register WHERE length(acct_open_date) > 100
UNION ALL
SELECT DISTINCT 'card_register' AS table_name, 'year_pin_last_changed' AS column_name, concat_ws('/', CAST(user_id AS VARCHAR), CAST(card_index AS VARCHAR)) AS row_ref, CAST(length(year_pin_last_changed) AS INT) AS length FROM card_register WHERE length(year_pin_last_changed) > 100
)
