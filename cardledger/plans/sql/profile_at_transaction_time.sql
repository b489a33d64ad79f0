-- Loaded facts with each profile column's last value supplied by then, else the loaded one.
WITH ok AS (
    SELECT DISTINCT ON (change_id) * REPLACE (
        CASE WHEN regexp_full_match(zipcode, '\s*[+-]?[0-9]+(\.0*)?\s*')
             THEN TRY_CAST(regexp_extract(zipcode, '^\s*([+-]?[0-9]+)', 1) AS INT) END AS zipcode)
    FROM cardholder_changes
    WHERE user_id IN (SELECT user_id FROM load_cardholders)
      AND greatest(length(address), length(city), length(state), length(zipcode), length(yearly_income_person),
                   length(total_debt), 0) <= 100
)
SELECT f.transaction_time, f.user_id, f.card_index, f.amount,
       coalesce((SELECT arg_max(city, (changed_at, change_id)) FROM ok c WHERE c.user_id = f.user_id AND c.changed_at <= f.transaction_time AND city IS NOT NULL), u.city) AS city,
       coalesce((SELECT arg_max(state, (changed_at, change_id)) FROM ok c WHERE c.user_id = f.user_id AND c.changed_at <= f.transaction_time AND state IS NOT NULL), u.state) AS state,
       coalesce((SELECT arg_max(zipcode, (changed_at, change_id)) FROM ok c WHERE c.user_id = f.user_id AND c.changed_at <= f.transaction_time AND zipcode IS NOT NULL), u.zipcode) AS zipcode,
       coalesce((SELECT arg_max(yearly_income_person, (changed_at, change_id)) FROM ok c WHERE c.user_id = f.user_id AND c.changed_at <= f.transaction_time AND yearly_income_person IS NOT NULL), u.yearly_income_person) AS yearly_income_person,
       coalesce((SELECT arg_max(total_debt, (changed_at, change_id)) FROM ok c WHERE c.user_id = f.user_id AND c.changed_at <= f.transaction_time AND total_debt IS NOT NULL), u.total_debt) AS total_debt,
       coalesce((SELECT arg_max(fico_score, (changed_at, change_id)) FROM ok c WHERE c.user_id = f.user_id AND c.changed_at <= f.transaction_time AND fico_score IS NOT NULL), u.fico_score) AS fico_score,
       coalesce((SELECT arg_max(num_credit_cards, (changed_at, change_id)) FROM ok c WHERE c.user_id = f.user_id AND c.changed_at <= f.transaction_time AND num_credit_cards IS NOT NULL), u.num_credit_cards) AS num_credit_cards
FROM loaded_facts f LEFT JOIN load_cardholders u ON u.user_id = f.user_id
