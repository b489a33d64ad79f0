-- Staged rows missing a value the facts require, one row per missing column.
SELECT source_file, id, batch_no, column_name FROM (
    SELECT source_file, id, batch_no, unnest([
        CASE WHEN transaction_time IS NULL THEN 'transaction_time' END,
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN card_index IS NULL THEN 'card_index' END,
        CASE WHEN amount IS NULL THEN 'amount' END,
        CASE WHEN use_chip IS NULL THEN 'use_chip' END,
        CASE WHEN merchant_name IS NULL THEN 'merchant_name' END,
        CASE WHEN merchant_city IS NULL THEN 'merchant_city' END]) AS column_name
    FROM staged_txns
) WHERE column_name IS NOT NULL
