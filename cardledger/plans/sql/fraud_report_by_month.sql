-- The fraud report of each month of 2018.
SELECT period, fraud_dt, client_id, fraud_type, report_dt FROM period_findings WHERE kind = 'month'
