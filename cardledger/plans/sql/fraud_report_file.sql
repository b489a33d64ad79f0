-- The yearly fraud report as its CSV lines read back: numbered from 0 in report order.
SELECT CAST(row_number() OVER (ORDER BY fraud_dt, client_id, fraud_type) - 1 AS BIGINT) AS "index",
       strftime(fraud_dt, '%Y-%m-%d %H:%M:%S') AS FRAUD_DT, client_id AS Client_ID, fraud_type AS FRAUD_TYPE,
       strftime(report_dt, '%Y-%m-%d %H:%M:%S') AS REPORT_DT
FROM fraud_report
