-- Transaction times converted to UTC; unreadable ones are null.
SELECT file_name, line_no, ({{txn_time}} - to_seconds((CASE WHEN regexp_full_match(regexp_replace((CASE WHEN ts IN {{null_tokens}} THEN NULL ELSE ts END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?(Z|[+-][0-9]{1,2}:[0-9]{2})?') AND regexp_matches(regexp_replace((CASE WHEN ts IN {{null_tokens}} THEN NULL ELSE ts END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$') THEN (CAST(regexp_extract(regexp_replace((CASE WHEN ts IN {{null_tokens}} THEN NULL ELSE ts END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$', 2) AS INTEGER) * 3600 + CAST(regexp_extract(regexp_replace((CASE WHEN ts IN {{null_tokens}} THEN NULL ELSE ts END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$', 3) AS INTEGER) * 60) * (CASE WHEN regexp_extract(regexp_replace((CASE WHEN ts IN {{null_tokens}} THEN NULL ELSE ts END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '([+-])([0-9]{1,2}):([0-9]{2})$', 1) = '-' THEN -1 ELSE 1 END) ELSE 0 END))) AS ts FROM txn_feed
