-- Every version of every transaction, numbered by the start of its validity.
WITH v AS (
    SELECT transaction_time, user_id, card_index, start_time AS valid_from, finish_time AS valid_to,
           amount, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, err
    FROM load_history
    UNION ALL
    SELECT transaction_time, user_id, card_index, coalesce(upd_time, ins_time), NULL,
           amount, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, err
    FROM loaded_facts
)
SELECT transaction_time, user_id, card_index,
       CAST(row_number() OVER (PARTITION BY transaction_time, user_id, card_index
                               ORDER BY valid_from, valid_to NULLS LAST) AS INT) AS version,
       valid_from, valid_to, amount, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, err
FROM v
