-- Account opening time as a wall clock.
(CASE WHEN regexp_full_match(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?(Z|[+-][0-9]{1,2}:[0-9]{2})?') THEN try_strptime(regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[1] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[2] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[3] || ' ' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[4] || ':' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[5] || ':' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[6], '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[1] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[2] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[3] || ' ' || '0' || ':' || '0' || ':' || '0', '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[3] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[1] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[2] || ' ' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[4] || ':' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[5] || ':' || '0', '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[3] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[1] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[2] || ' ' || '0' || ':' || '0' || ':' || '0', '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[1] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[2] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[3] || ' ' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[4] || ':' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[5] || ':' || '0', '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[3] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[1] || '-' || regexp_extract_all(regexp_replace((CASE WHEN opened_at IN {{null_tokens}} THEN NULL ELSE opened_at END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]+')[2] || ' ' || '0' || ':' || '0' || ':' || '0', '%Y-%m-%d %H:%M:%S') END)
