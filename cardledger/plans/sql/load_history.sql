-- One row per update applied by the load: the replaced version and its validity interval.
SELECT 'upd' AS operation, transaction_time, user_id, card_index,
       p_amount AS amount, p_use_chip AS use_chip, p_merchant_name AS merchant_name,
       p_merchant_city AS merchant_city, p_merchant_state AS merchant_state, p_zip AS zip,
       p_mcc AS mcc, p_err AS err, prev_start AS start_time, now_b AS finish_time
FROM load_ledger WHERE cls = 'updated'
