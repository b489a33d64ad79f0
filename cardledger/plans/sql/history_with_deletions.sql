-- The load's history, and each fact named in a deletion request closed at the deletion run.
SELECT * FROM load_history
UNION ALL
SELECT 'del', transaction_time, user_id, card_index, amount, use_chip, merchant_name, merchant_city, merchant_state,
       zip, mcc, err, coalesce(upd_time, ins_time), TIMESTAMP '2019-02-01 00:00:00'
FROM loaded_facts SEMI JOIN txn_deletions USING (transaction_time, user_id, card_index)
