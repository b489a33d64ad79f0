-- The fraud report of every valid analyst request.
SELECT request_id, fraud_dt, client_id, fraud_type, report_dt FROM period_findings WHERE kind = 'request'
