-- Every account row standardised, lenient profile.
SELECT file_name, line_no, upper(regexp_replace((CASE WHEN account_id IN {{null_tokens}} THEN NULL ELSE account_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS account_id, upper(regexp_replace((CASE WHEN customer_id IN {{null_tokens}} THEN NULL ELSE customer_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS customer_id, (CASE WHEN regexp_replace((CASE WHEN type IN {{null_tokens}} THEN NULL ELSE type END), '^{{white_space}}+|{{white_space}}+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace((CASE WHEN type IN {{null_tokens}} THEN NULL ELSE type END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '\p{L}+|\P{L}+'), lambda p: upper(p[1]) || lower(p[2:])), '') END) AS type, (CASE WHEN (CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END) IS NULL THEN 'USD' ELSE nullif(replace(replace(upper(regexp_replace((CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END), '^{{white_space}}+|{{white_space}}+$', '', 'g')), '$', ''), ' ', ''), '') END) AS currency, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(upper((CASE WHEN balance IN {{null_tokens}} THEN NULL ELSE balance END)), '$', ''), 'USD', ''), ',', ''), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(replace(replace(upper((CASE WHEN balance IN {{null_tokens}} THEN NULL ELSE balance END)), '$', ''), 'USD', ''), ',', ''), '^{{white_space}}+|{{white_space}}+$', '', 'g') AS DECIMAL(18,2)) END) AS balance, nullif(upper(regexp_replace((CASE WHEN status IN {{null_tokens}} THEN NULL ELSE status END), '^{{white_space}}+|{{white_space}}+$', '', 'g')), 'NONE') AS status, coalesce({{opening_time}}, TIMESTAMP '1970-01-01 00:00:00') AS opened_at, upper(regexp_replace((CASE WHEN branch_id IN {{null_tokens}} THEN NULL ELSE branch_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS branch_id FROM account_feed
