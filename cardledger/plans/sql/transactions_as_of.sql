-- Facts as they stood at 2019-01-07 12:00:00.
SELECT transaction_time, user_id, card_index, amount, use_chip, merchant_name, merchant_city,
       merchant_state, zip, mcc, err, coalesce(upd_time, ins_time) AS valid_from
FROM loaded_facts WHERE coalesce(upd_time, ins_time) <= TIMESTAMP '2019-01-07 12:00:00'
UNION ALL
SELECT transaction_time, user_id, card_index, amount, use_chip, merchant_name, merchant_city,
       merchant_state, zip, mcc, err, start_time
FROM load_history
WHERE start_time <= TIMESTAMP '2019-01-07 12:00:00' AND TIMESTAMP '2019-01-07 12:00:00' < finish_time
