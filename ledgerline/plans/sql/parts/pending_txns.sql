-- Lenient transactions of the files pending for the warehouse.
(SELECT first(file_name ORDER BY file_name, line_no) AS file_name, first(line_no ORDER BY file_name, line_no) AS line_no, txn_id, src_account_id, dst_account_id, amount, currency, channel, ts, status FROM (SELECT file_name, line_no, upper(regexp_replace((CASE WHEN txn_id IN {{null_tokens}} THEN NULL ELSE txn_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS txn_id, upper(regexp_replace((CASE WHEN src_account_id IN {{null_tokens}} THEN NULL ELSE src_account_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS src_account_id, upper(regexp_replace((CASE WHEN dst_account_id IN {{null_tokens}} THEN NULL ELSE dst_account_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS dst_account_id, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(upper((CASE WHEN amount IN {{null_tokens}} THEN NULL ELSE amount END)), '$', ''), 'USD', ''), ',', ''), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(replace(replace(upper((CASE WHEN amount IN {{null_tokens}} THEN NULL ELSE amount END)), '$', ''), 'USD', ''), ',', ''), '^{{white_space}}+|{{white_space}}+$', '', 'g') AS DECIMAL(18,2)) END) AS amount, (CASE WHEN (CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END) IS NULL OR regexp_replace((CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END), '^{{white_space}}+|{{white_space}}+$', '', 'g') = '' THEN 'USD' ELSE nullif(replace(replace(upper((CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END)), '$', ''), ' ', ''), '') END) AS currency, upper(regexp_replace((CASE WHEN channel IN {{null_tokens}} THEN NULL ELSE channel END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS channel, coalesce({{txn_time}}, TIMESTAMP '1970-01-01 00:00:00') AS ts, upper(regexp_replace((CASE WHEN status IN {{null_tokens}} THEN NULL ELSE status END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS status FROM (SELECT * FROM txn_feed WHERE file_name IN (SELECT DISTINCT file_name FROM landing_files WHERE file_name NOT IN (SELECT file_name FROM loaded_files WHERE target = 'warehouse')))) GROUP BY ALL)
