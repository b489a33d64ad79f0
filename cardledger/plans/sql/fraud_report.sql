-- The findings of the year 2018.
SELECT fraud_dt, client_id, fraud_type, report_dt FROM period_findings WHERE kind = 'year'
