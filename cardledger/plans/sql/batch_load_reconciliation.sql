-- Per batch, every staged row counted once by how the load ended it.
WITH cards AS (
    SELECT DISTINCT user_id, card_index FROM card_register
    WHERE user_id IS NOT NULL AND card_index IS NOT NULL
),
tagged AS (
    SELECT s.batch_no,
           CASE WHEN s.transaction_time IS NULL OR s.user_id IS NULL OR s.card_index IS NULL THEN 'lost_null_key'
                WHEN c.user_id IS NULL THEN 'lost_orphan' END AS lost
    FROM staged_txns s LEFT JOIN cards c ON s.user_id = c.user_id AND s.card_index = c.card_index
),
lost AS (
    SELECT batch_no, count(*) AS staged,
           count(*) FILTER (WHERE lost = 'lost_null_key') AS lost_null_key,
           count(*) FILTER (WHERE lost = 'lost_orphan') AS lost_orphan
    FROM tagged GROUP BY batch_no
),
q AS (
    SELECT batch_no, count(*) AS quarantined FROM load_quarantine GROUP BY batch_no
),
c AS (
    SELECT batch_no,
           count(*) FILTER (WHERE cls IN ('appended', 'conflict')) AS appended,
           count(*) FILTER (WHERE cls = 'inserted_late') AS inserted_late,
           count(*) FILTER (WHERE cls = 'updated') AS updated,
           count(*) FILTER (WHERE cls = 'unchanged') AS unchanged
    FROM load_ledger GROUP BY batch_no
)
SELECT CAST(lost.batch_no AS INT) AS batch_no, staged, lost_null_key, lost_orphan,
       coalesce(quarantined, 0) AS quarantined, coalesce(appended, 0) AS appended,
       coalesce(inserted_late, 0) AS inserted_late, coalesce(updated, 0) AS updated,
       coalesce(unchanged, 0) AS unchanged
FROM lost LEFT JOIN q USING (batch_no) LEFT JOIN c USING (batch_no)
