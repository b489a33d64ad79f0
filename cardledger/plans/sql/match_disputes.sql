-- Each dispute with the amount of the fact it names, and how far the two agree.
WITH claims AS (SELECT DISTINCT ON (dispute_id) * FROM disputes)
SELECT d.dispute_id,
       CASE WHEN f.ins_time IS NOT NULL AND f.amount = d.amount THEN 'agrees'
            WHEN f.ins_time IS NOT NULL AND EXISTS (
                SELECT 1 FROM load_history h WHERE h.transaction_time = d.transaction_time AND h.user_id = d.user_id
                AND h.card_index = d.card_index AND h.amount = d.amount) THEN 'corrected'
            WHEN f.ins_time IS NOT NULL THEN 'differs'
            WHEN EXISTS (
                SELECT 1 FROM load_quarantine q WHERE q.transaction_time = d.transaction_time AND q.user_id = d.user_id
                AND q.card_index = d.card_index) THEN 'quarantined'
            ELSE 'unknown' END AS status,
       d.amount AS claimed, f.amount AS stored
FROM claims d LEFT JOIN loaded_facts f USING (transaction_time, user_id, card_index)
