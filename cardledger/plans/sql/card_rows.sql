-- Distinct card-export rows with their mask and the first rule each breaks.
WITH r AS (
    SELECT DISTINCT user_id, card_index, card_brand, card_type, card_number, expires, cvv, has_chip,
           cards_issued, credit_limit, acct_open_date, year_pin_last_changed
    FROM card_register
),
s1 AS (
    SELECT r.*, CASE WHEN length(card_number) <= 6 THEN card_number WHEN length(card_number) < 16 THEN replace(card_number, substr(card_number, 7, 5), 'XXXXX') ELSE replace(card_number, substr(card_number, 7, 6), 'XXXXXX') END AS masked,
           NOT coalesce(regexp_full_match(card_number, '[0-9]+'), false) AS bad_number,
           user_id NOT IN (SELECT user_id FROM load_cardholders) OR user_id IS NULL AS unknown_user
    FROM r
),
s2 AS (
    SELECT s1.*, CASE WHEN NOT bad_number AND NOT unknown_user
                      THEN count(*) FILTER (WHERE NOT bad_number AND NOT unknown_user) OVER (PARTITION BY user_id, card_index) END AS same_card
    FROM s1
),
s3 AS (
    SELECT s2.*, CASE WHEN NOT bad_number AND NOT unknown_user AND same_card = 1
                      THEN count(*) FILTER (WHERE NOT bad_number AND NOT unknown_user AND same_card = 1) OVER (PARTITION BY card_number) END AS same_number
    FROM s2
),
s4 AS (
    SELECT s3.*, CASE WHEN NOT bad_number AND NOT unknown_user AND same_card = 1 AND same_number = 1
                      THEN count(*) FILTER (WHERE NOT bad_number AND NOT unknown_user AND same_card = 1 AND same_number = 1) OVER (PARTITION BY masked) END AS same_mask
    FROM s3
)
SELECT s4.*,
       CASE WHEN bad_number THEN 'bad number' WHEN unknown_user THEN 'unknown user'
            WHEN same_card > 1 THEN 'duplicate card' WHEN same_number > 1 THEN 'number reuse'
            WHEN same_mask > 1 THEN 'mask collision'
            WHEN NOT coalesce(regexp_full_match(expires, '(0?[1-9]|1[0-2])/[0-9]{4}') AND split_part(expires, '/', 2) <> '0000', false)
              OR NOT coalesce(regexp_full_match(acct_open_date, '(0?[1-9]|1[0-2])/[0-9]{4}') AND split_part(acct_open_date, '/', 2) <> '0000', false)
              OR NOT coalesce(regexp_full_match(year_pin_last_changed, '[0-9]{4}'), false) THEN 'bad date'
            WHEN length(card_number) > 20 OR length(card_brand) > 100 OR length(card_type) > 100
              OR length(expires) > 100 OR length(has_chip) > 100 OR length(credit_limit) > 100
              OR length(acct_open_date) > 100 OR length(year_pin_last_changed) > 100 THEN 'too long'
       END AS reason
FROM s4
