-- Rows of each KEY to be erased in facts, history and quarantine.
WITH wanted AS (
    SELECT DISTINCT transaction_time, user_id, card_index FROM txn_deletions WHERE reason = 'GDPR erasure request'
)
SELECT w.*,
       (SELECT count(*) FROM loaded_facts t WHERE (t.transaction_time, t.user_id, t.card_index) = (w.transaction_time, w.user_id, w.card_index)) AS facts,
       (SELECT count(*) FROM load_history t WHERE (t.transaction_time, t.user_id, t.card_index) = (w.transaction_time, w.user_id, w.card_index)) AS versions,
       (SELECT count(*) FROM load_quarantine t WHERE (t.transaction_time, t.user_id, t.card_index) = (w.transaction_time, w.user_id, w.card_index)) AS quarantined
FROM wanted w
