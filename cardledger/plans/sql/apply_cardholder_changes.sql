-- Loaded cardholders after the change feed: last supplied value per column, stamped when changed.
WITH c AS (
    SELECT DISTINCT ON (change_id) * FROM cardholder_changes
),
ok AS (
    SELECT c.* FROM c
    WHERE user_id IN (SELECT user_id FROM load_cardholders)
      AND NOT coalesce(length(address) > 100 OR length(city) > 100 OR length(state) > 100 OR length(zipcode) > 100
                       OR length(yearly_income_person) > 100 OR length(total_debt) > 100, false)
),
latest AS (
    SELECT user_id,
           arg_max(address, (changed_at, change_id)) FILTER (WHERE address IS NOT NULL) AS address,
           arg_max(city, (changed_at, change_id)) FILTER (WHERE city IS NOT NULL) AS city,
           arg_max(state, (changed_at, change_id)) FILTER (WHERE state IS NOT NULL) AS state,
           arg_max(CASE WHEN regexp_full_match(zipcode, '\s*[+-]?[0-9]+(\.0*)?\s*')
                        THEN TRY_CAST(regexp_extract(zipcode, '^\s*([+-]?[0-9]+)', 1) AS INT) END,
                   (changed_at, change_id))
               FILTER (WHERE regexp_full_match(zipcode, '\s*[+-]?[0-9]+(\.0*)?\s*')) AS zipcode,
           arg_max(yearly_income_person, (changed_at, change_id)) FILTER (WHERE yearly_income_person IS NOT NULL) AS yearly_income_person,
           arg_max(total_debt, (changed_at, change_id)) FILTER (WHERE total_debt IS NOT NULL) AS total_debt,
           arg_max(fico_score, (changed_at, change_id)) FILTER (WHERE fico_score IS NOT NULL) AS fico_score,
           arg_max(num_credit_cards, (changed_at, change_id)) FILTER (WHERE num_credit_cards IS NOT NULL) AS num_credit_cards
    FROM ok GROUP BY user_id
)
SELECT u.user_id, u.person, u.current_age, u.retirement_age, u.birth_year, u.birth_month, u.gender,
       coalesce(l.address, u.address) AS address, u.apartment, coalesce(l.city, u.city) AS city,
       coalesce(l.state, u.state) AS state, coalesce(l.zipcode, u.zipcode) AS zipcode, u.latitude, u.longitude,
       u.per_capita_income_zipcode, coalesce(l.yearly_income_person, u.yearly_income_person) AS yearly_income_person,
       coalesce(l.total_debt, u.total_debt) AS total_debt, coalesce(l.fico_score, u.fico_score) AS fico_score,
       coalesce(l.num_credit_cards, u.num_credit_cards) AS num_credit_cards, u.data_ins,
       CASE WHEN l.user_id IS NOT NULL THEN TIMESTAMP '2019-02-01 00:00:00' ELSE u.data_upd END AS data_upd
FROM load_cardholders u LEFT JOIN latest l ON u.user_id = l.user_id
