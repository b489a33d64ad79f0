-- Exact distinct merchants per client (the estimate's target).
SELECT user_id, count(DISTINCT merchant_name) AS merchants_est FROM loaded_facts GROUP BY user_id
