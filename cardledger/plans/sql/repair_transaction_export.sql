-- Raw export lines repaired into 12 text fields, numbered from 0 per file.
WITH l AS (
    SELECT source_file, line_no, string_split(line, ',') AS f FROM txn_export_lines WHERE line_no <> 0
)
SELECT source_file, line_no - 1 AS id,
       substr(f[1], 1, greatest(length(f[1]) - 4, 0)) AS transaction_time,
       f[2] AS user_id, f[3] AS card_index, f[4] AS amount, f[5] AS use_chip, f[6] AS merchant_name,
       f[7] AS merchant_city, f[8] AS merchant_state, f[9] AS zip, f[10] AS mcc,
       CASE WHEN len(f) >= 11 THEN array_to_string(f[11:], ' ') END AS err
FROM l
