-- Names and account types title-cased after every non-letter.
SELECT 'customer' AS entity, file_name, line_no, (CASE WHEN regexp_replace(regexp_replace((CASE WHEN name IN {{null_tokens}} THEN NULL ELSE name END), '{{white_space}}+', ' ', 'g'), '^{{white_space}}+|{{white_space}}+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(regexp_replace((CASE WHEN name IN {{null_tokens}} THEN NULL ELSE name END), '{{white_space}}+', ' ', 'g'), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '\p{L}+|\P{L}+'), lambda p: upper(p[1]) || lower(p[2:])), '') END) AS value FROM customer_feed UNION ALL SELECT 'account' AS entity, file_name, line_no, (CASE WHEN regexp_replace((CASE WHEN type IN {{null_tokens}} THEN NULL ELSE type END), '^{{white_space}}+|{{white_space}}+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace((CASE WHEN type IN {{null_tokens}} THEN NULL ELSE type END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '\p{L}+|\P{L}+'), lambda p: upper(p[1]) || lower(p[2:])), '') END) AS value FROM account_feed
