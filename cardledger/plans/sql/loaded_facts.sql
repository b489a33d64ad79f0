-- Current facts after loading all batches: each KEY's last singleton.
SELECT transaction_time, user_id, card_index, amount, use_chip, merchant_name, merchant_city,
       merchant_state, zip, mcc, err, ins_time, upd_time
FROM load_ledger
WHERE from_last = 1
