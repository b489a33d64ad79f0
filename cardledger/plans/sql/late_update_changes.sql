-- Each applied update with the names of the payload columns it changed.
SELECT CAST(batch_no AS INT) AS batch_no, transaction_time, user_id, card_index,
       list_filter([
           CASE WHEN amount IS DISTINCT FROM p_amount THEN 'amount' END,
           CASE WHEN use_chip IS DISTINCT FROM p_use_chip THEN 'use_chip' END,
           CASE WHEN merchant_name IS DISTINCT FROM p_merchant_name THEN 'merchant_name' END,
           CASE WHEN merchant_city IS DISTINCT FROM p_merchant_city THEN 'merchant_city' END,
           CASE WHEN merchant_state IS DISTINCT FROM p_merchant_state THEN 'merchant_state' END,
           CASE WHEN zip IS DISTINCT FROM p_zip THEN 'zip' END,
           CASE WHEN mcc IS DISTINCT FROM p_mcc THEN 'mcc' END,
           CASE WHEN err IS DISTINCT FROM p_err THEN 'err' END], lambda x: x IS NOT NULL) AS changed
FROM load_ledger WHERE cls = 'updated'
