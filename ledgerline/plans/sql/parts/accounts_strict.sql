-- Strict accounts of clean customers.
(SELECT * FROM (SELECT first(file_name ORDER BY file_name, line_no) AS file_name, first(line_no ORDER BY file_name, line_no) AS line_no, account_id, customer_id, type, currency, balance, status, opened_at, branch_id FROM (SELECT file_name, line_no, upper(regexp_replace((CASE WHEN account_id IN {{null_tokens}} THEN NULL ELSE account_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS account_id, upper(regexp_replace((CASE WHEN customer_id IN {{null_tokens}} THEN NULL ELSE customer_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS customer_id, (CASE WHEN regexp_replace((CASE WHEN type IN {{null_tokens}} THEN NULL ELSE type END), '^{{white_space}}+|{{white_space}}+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace((CASE WHEN type IN {{null_tokens}} THEN NULL ELSE type END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '\p{L}+|\P{L}+'), lambda p: upper(p[1]) || lower(p[2:])), '') END) AS type, (CASE WHEN (CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END) IS NULL THEN NULL WHEN replace(replace(upper((CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END)), '$', ''), ' ', '') IN ('USD', 'EUR') THEN replace(replace(upper((CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END)), '$', ''), ' ', '') ELSE 'USD' END) AS currency, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(upper((CASE WHEN balance IN {{null_tokens}} THEN NULL ELSE balance END)), '$', ''), 'USD', ''), ',', ''), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(replace(replace(upper((CASE WHEN balance IN {{null_tokens}} THEN NULL ELSE balance END)), '$', ''), 'USD', ''), ',', ''), '^{{white_space}}+|{{white_space}}+$', '', 'g') AS DECIMAL(18,2)) END) AS balance, nullif(upper(regexp_replace((CASE WHEN status IN {{null_tokens}} THEN NULL ELSE status END), '^{{white_space}}+|{{white_space}}+$', '', 'g')), 'NONE') AS status, ({{opening_time}} - to_seconds((CASE WHEN regexp_full_match(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?(Z|[+-][0-9]{1,2}:[0-9]{2})?') AND regexp_matches(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$') THEN (CAST(regexp_extract(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$', 2) AS INTEGER) * 3600 + CAST(regexp_extract(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$', 3) AS INTEGER) * 60) * (CASE WHEN regexp_extract(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$', 1) = '-' THEN -1 ELSE 1 END) ELSE 0 END))) AS opened_at, upper(regexp_replace((CASE WHEN branch_id IN {{null_tokens}} THEN NULL ELSE branch_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS branch_id FROM account_feed) GROUP BY ALL) WHERE customer_id IN (SELECT customer_id FROM {{customers}}))
