-- The latest version of each KEY that batch 6 did not write, for KEYs with a version left.
WITH versions AS (
    SELECT transaction_time, user_id, card_index, amount, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, err,
           start_time AS valid_from
    FROM load_history
    UNION ALL
    SELECT transaction_time, user_id, card_index, amount, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, err,
           coalesce(upd_time, ins_time)
    FROM loaded_facts
)
SELECT * FROM versions
WHERE valid_from <> TIMESTAMP '2019-01-07 00:00:00'
QUALIFY row_number() OVER (PARTITION BY transaction_time, user_id, card_index ORDER BY valid_from DESC) = 1
