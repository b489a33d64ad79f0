-- Repaired export rows with missing spellings nulled, parsed, and the first field that fails to parse.
WITH n AS (
    SELECT source_file, id,
           CASE WHEN transaction_time IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE transaction_time END AS transaction_time,
           CASE WHEN user_id IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE user_id END AS user_id,
           CASE WHEN card_index IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE card_index END AS card_index,
           CASE WHEN amount IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE amount END AS amount,
           CASE WHEN use_chip IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE use_chip END AS use_chip,
           CASE WHEN merchant_name IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE merchant_name END AS merchant_name,
           CASE WHEN merchant_city IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE merchant_city END AS merchant_city,
           CASE WHEN merchant_state IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE merchant_state END AS merchant_state,
           CASE WHEN zip IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE zip END AS zip,
           CASE WHEN mcc IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE mcc END AS mcc,
           CASE WHEN err IN ('', 'nan', 'NaN', 'NA', 'N/A', 'NULL', 'null') THEN NULL ELSE err END AS err
    FROM repair_transaction_export
),
p AS (
    SELECT n.*,
           CASE WHEN regexp_full_match(transaction_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(transaction_time AS TIMESTAMP) END AS t_time,
           CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS t_user,
           CASE WHEN regexp_full_match(card_index, '[+-]?[0-9]+') THEN TRY_CAST(card_index AS INT) END AS t_card,
           TRY_CAST(amount AS DOUBLE) AS t_amount,
           CASE WHEN regexp_full_match(merchant_name, '[+-]?[0-9]+') THEN TRY_CAST(merchant_name AS BIGINT) END AS t_merchant,
           CASE WHEN regexp_full_match(zip, '\s*[+-]?[0-9]+(\.0*)?\s*')
                THEN TRY_CAST(regexp_extract(zip, '^\s*([+-]?[0-9]+)', 1) AS INT) END AS t_zip,
           CASE WHEN regexp_full_match(mcc, '[+-]?[0-9]+') THEN TRY_CAST(mcc AS INT) END AS t_mcc
    FROM n
)
SELECT p.*,
       CASE WHEN transaction_time IS NOT NULL AND t_time IS NULL THEN 'transaction_time'
            WHEN user_id IS NOT NULL AND t_user IS NULL THEN 'user_id'
            WHEN card_index IS NOT NULL AND t_card IS NULL THEN 'card_index'
            WHEN amount IS NOT NULL AND t_amount IS NULL THEN 'amount'
            WHEN merchant_name IS NOT NULL AND t_merchant IS NULL THEN 'merchant_name'
            WHEN zip IS NOT NULL AND t_zip IS NULL THEN 'zip'
            WHEN mcc IS NOT NULL AND t_mcc IS NULL THEN 'mcc' END AS reject_column
FROM p
