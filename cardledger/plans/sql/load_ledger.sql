-- Every staged singleton of a load of all batches in batch order, classified against the
-- facts stored before its batch: appended, inserted_late, updated, unchanged or conflict.
WITH batches AS (
    SELECT batch_no, max(transaction_time) AS latest
    FROM staged_txns
    GROUP BY batch_no
),
marks AS (
    SELECT batch_no,
           coalesce(last_value(latest IGNORE NULLS) OVER (ORDER BY batch_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    TIMESTAMP '1800-01-01 00:00:00') AS mark_before,
           TIMESTAMP '2019-01-01 00:00:00' + batch_no * INTERVAL 1 DAY AS now_b
    FROM batches
),
cards AS (
    SELECT DISTINCT user_id, card_index FROM card_register
    WHERE user_id IS NOT NULL AND card_index IS NOT NULL
),
kept AS (
    SELECT s.* FROM staged_txns s
    JOIN cards c ON s.user_id = c.user_id AND s.card_index = c.card_index
    WHERE s.transaction_time IS NOT NULL
),
counted AS (
    SELECT kept.*,
           count(*) OVER (PARTITION BY batch_no, transaction_time, user_id, card_index) AS n
    FROM kept
),
single AS (
    SELECT c.*, m.mark_before, m.now_b,
           row_number() OVER w AS seq,
           lag(amount) OVER w AS p_amount, lag(use_chip) OVER w AS p_use_chip,
           lag(merchant_name) OVER w AS p_merchant_name, lag(merchant_city) OVER w AS p_merchant_city,
           lag(merchant_state) OVER w AS p_merchant_state, lag(zip) OVER w AS p_zip,
           lag(mcc) OVER w AS p_mcc, lag(err) OVER w AS p_err
    FROM counted c JOIN marks m USING (batch_no)
    WHERE n = 1
    WINDOW w AS (PARTITION BY transaction_time, user_id, card_index ORDER BY batch_no)
),
classed AS (
    SELECT single.*,
           CASE WHEN seq = 1 AND transaction_time > mark_before THEN 'appended'
                WHEN seq = 1 THEN 'inserted_late'
                WHEN transaction_time > mark_before THEN 'conflict'
                WHEN amount IS NOT DISTINCT FROM p_amount AND use_chip IS NOT DISTINCT FROM p_use_chip
                     AND merchant_name IS NOT DISTINCT FROM p_merchant_name
                     AND merchant_city IS NOT DISTINCT FROM p_merchant_city
                     AND merchant_state IS NOT DISTINCT FROM p_merchant_state
                     AND zip IS NOT DISTINCT FROM p_zip AND mcc IS NOT DISTINCT FROM p_mcc
                     AND err IS NOT DISTINCT FROM p_err THEN 'unchanged'
                ELSE 'updated' END AS cls
    FROM single
)
SELECT classed.*,
       max(CASE WHEN cls IN ('appended', 'inserted_late', 'updated') THEN now_b END)
           OVER (PARTITION BY transaction_time, user_id, card_index ORDER BY batch_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_start,
       min(now_b) OVER (PARTITION BY transaction_time, user_id, card_index) AS ins_time,
       max(CASE WHEN cls = 'updated' THEN now_b END)
           OVER (PARTITION BY transaction_time, user_id, card_index) AS upd_time,
       row_number() OVER (PARTITION BY transaction_time, user_id, card_index ORDER BY batch_no DESC) AS from_last
FROM classed
