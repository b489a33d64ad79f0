-- Export rows staging refuses, with the first failing column and its text.
SELECT source_file, id, reject_column AS column_name,
       CASE reject_column WHEN 'transaction_time' THEN transaction_time WHEN 'user_id' THEN user_id
            WHEN 'card_index' THEN card_index WHEN 'amount' THEN amount WHEN 'merchant_name' THEN merchant_name
            WHEN 'zip' THEN zip WHEN 'mcc' THEN mcc END AS value
FROM export_parsed WHERE reject_column IS NOT NULL
