-- Yearly findings per client and type: count, first and latest.
SELECT client_id, fraud_type, count(*) AS findings, min(fraud_dt) AS first, max(fraud_dt) AS latest
FROM fraud_report GROUP BY client_id, fraud_type
