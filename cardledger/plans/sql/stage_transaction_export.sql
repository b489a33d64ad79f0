-- Export rows whose present values all parse, typed as staging rows.
SELECT source_file, id, t_time AS transaction_time, t_user AS user_id, t_card AS card_index, t_amount AS amount,
       use_chip, t_merchant AS merchant_name, merchant_city, merchant_state, t_zip AS zip, t_mcc AS mcc, err
FROM export_parsed WHERE reject_column IS NULL
