-- Transaction currencies, lenient profile.
SELECT file_name, line_no, (CASE WHEN (CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END) IS NULL OR regexp_replace((CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END), '^{{white_space}}+|{{white_space}}+$', '', 'g') = '' THEN 'USD' ELSE nullif(replace(replace(upper((CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END)), '$', ''), ' ', ''), '') END) AS currency FROM txn_feed
