-- Facts and history rows per monthly storage bucket, one bucket before 2018.
WITH both_tables AS (
    SELECT 'transactions' AS table_name, transaction_time FROM loaded_facts
    UNION ALL
    SELECT 'transaction_hist', transaction_time FROM load_history
)
SELECT table_name,
       CASE WHEN transaction_time < TIMESTAMP '2018-01-01 00:00:00' THEN '0000-00'
            ELSE strftime(transaction_time, '%Y-%m') END AS bucket,
       count(*) AS rows
FROM both_tables GROUP BY ALL
