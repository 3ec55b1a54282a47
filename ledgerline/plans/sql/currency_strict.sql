-- Transaction currencies, strict profile.
SELECT file_name, line_no, (CASE WHEN (CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END) IS NULL THEN NULL WHEN replace(replace(upper((CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END)), '$', ''), ' ', '') IN ('USD', 'EUR') THEN replace(replace(upper((CASE WHEN currency IN {{null_tokens}} THEN NULL ELSE currency END)), '$', ''), ' ', '') ELSE 'USD' END) AS currency FROM txn_feed
