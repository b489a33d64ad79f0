-- What becomes of each quarantined KEY, judged by the copies of the latest batch that set it aside.
WITH latest AS (
    SELECT * FROM load_quarantine
    QUALIFY rank() OVER (PARTITION BY transaction_time, user_id, card_index ORDER BY batch_no DESC) = 1
),
payloads AS (
    SELECT transaction_time, user_id, card_index, batch_no, count(*) AS n,
           amount, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, err
    FROM latest GROUP BY ALL
),
judged AS (
    SELECT p.*, sum(n) OVER k AS copies, count(*) OVER k AS variants, row_number() OVER k AS pick,
           f.ins_time, f.amount AS f_amount, f.use_chip AS f_use_chip, f.merchant_name AS f_merchant_name,
           f.merchant_city AS f_merchant_city, f.merchant_state AS f_merchant_state, f.zip AS f_zip, f.mcc AS f_mcc, f.err AS f_err,
           (p.amount, p.use_chip, p.merchant_name, p.merchant_city, p.merchant_state, p.zip, p.mcc, p.err) IS NOT DISTINCT FROM
           (f.amount, f.use_chip, f.merchant_name, f.merchant_city, f.merchant_state, f.zip, f.mcc, f.err) AS same,
           coalesce(f.upd_time, f.ins_time) > TIMESTAMP '2019-01-01 00:00:00' + batch_no * INTERVAL 1 DAY AS newer
    FROM payloads p LEFT JOIN loaded_facts f USING (transaction_time, user_id, card_index)
    WINDOW k AS (PARTITION BY transaction_time, user_id, card_index)
),
settled AS (
    SELECT *, CASE WHEN variants > 1 THEN 'conflict' WHEN ins_time IS NULL THEN 'inserted'
                   WHEN same OR newer THEN 'kept' ELSE 'updated' END AS outcome
    FROM judged WHERE pick = 1
)
SELECT transaction_time, user_id, card_index, batch_no, copies, outcome,
       CASE WHEN outcome IN ('inserted', 'updated') THEN amount ELSE f_amount END,
       CASE WHEN outcome IN ('inserted', 'updated') THEN use_chip ELSE f_use_chip END,
       CASE WHEN outcome IN ('inserted', 'updated') THEN merchant_name ELSE f_merchant_name END,
       CASE WHEN outcome IN ('inserted', 'updated') THEN merchant_city ELSE f_merchant_city END,
       CASE WHEN outcome IN ('inserted', 'updated') THEN merchant_state ELSE f_merchant_state END,
       CASE WHEN outcome IN ('inserted', 'updated') THEN zip ELSE f_zip END,
       CASE WHEN outcome IN ('inserted', 'updated') THEN mcc ELSE f_mcc END,
       CASE WHEN outcome IN ('inserted', 'updated') THEN err ELSE f_err END
FROM settled
