-- Strict transactions, repeats collapsed.
(SELECT first(file_name ORDER BY file_name, line_no) AS file_name, first(line_no ORDER BY file_name, line_no) AS line_no, txn_id, src_account_id, dst_account_id, amount, currency, channel, ts, status FROM (SELECT file_name, line_no, upper(regexp_replace((CASE WHEN txn_id IN {{null_tokens}} THEN NULL ELSE txn_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS txn_id, upper(regexp_replace((CASE WHEN src_account_id IN {{null_tokens}} THEN NULL ELSE src_account_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS src_account_id, upper(regexp_replace((CASE WHEN dst_account_id IN {{null_tokens}} THEN NULL ELSE dst_account_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS dst_account_id, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(upper((CASE WHEN amount IN {{null_tokens}} THEN NULL ELSE amount END)), '$', ''), 'USD', ''), ',', ''), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(replace(replace(upper((CASE WHEN amount IN {{null_tokens}} THEN NULL ELSE amount END)), '$', ''), 'USD', ''), ',', ''), '^{{white_space}}+|{{white_space}}+$', '', 'g') AS DECIMAL(18,2)) END) AS amount, (CASE WHEN (CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END) IS NULL THEN NULL WHEN replace(replace(upper((CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END)), '$', ''), ' ', '') IN ('USD', 'EUR') THEN replace(replace(upper((CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END)), '$', ''), ' ', '') ELSE 'USD' END) AS currency, upper(regexp_replace((CASE WHEN channel IN {{null_tokens}} THEN NULL ELSE channel END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS channel, ({{txn_time}} - to_seconds((CASE WHEN regexp_full_match(regexp_replace((CASE WHEN ts IN {{null_tokens}} THEN NULL ELSE ts END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?(Z|[+-][0-9]{1,2}:[0-9]{2})?') AND regexp_matches(regexp_replace((CASE WHEN ts IN {{null_tokens}} THEN NULL ELSE ts END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$') THEN (CAST(regexp_extract(regexp_replace((CASE WHEN ts IN {{null_tokens}} THEN NULL ELSE ts END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$', 2) AS INTEGER) * 3600 + CAST(regexp_extract(regexp_replace((CASE WHEN ts IN {{null_tokens}} THEN NULL ELSE ts END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$', 3) AS INTEGER) * 60) * (CASE WHEN regexp_extract(regexp_replace((CASE WHEN ts IN {{null_tokens}} THEN NULL ELSE ts END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$', 1) = '-' THEN -1 ELSE 1 END) ELSE 0 END))) AS ts, upper(regexp_replace((CASE WHEN status IN {{null_tokens}} THEN NULL ELSE status END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS status FROM txn_feed) GROUP BY ALL)
