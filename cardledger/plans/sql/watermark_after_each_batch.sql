-- The load's mark before and after each batch.
WITH b AS (
    SELECT batch_no, max(transaction_time) AS latest FROM staged_txns GROUP BY batch_no
),
m AS (
    SELECT batch_no,
           coalesce(last_value(latest IGNORE NULLS) OVER (ORDER BY batch_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    TIMESTAMP '1800-01-01 00:00:00') AS mark_before,
           coalesce(last_value(latest IGNORE NULLS) OVER (ORDER BY batch_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    TIMESTAMP '1800-01-01 00:00:00') AS mark_after
    FROM b
)
SELECT CAST(batch_no AS INT) AS batch_no, mark_before, mark_after, mark_after < mark_before AS moved_back
FROM m
