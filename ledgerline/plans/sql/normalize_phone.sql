-- Phone numbers as +1 and ten digits, or null.
SELECT file_name, line_no, (CASE WHEN length(regexp_replace((CASE WHEN phone IN {{null_tokens}} THEN NULL ELSE phone END), '[^0-9]', '', 'g')) = 10 THEN '+1' || regexp_replace((CASE WHEN phone IN {{null_tokens}} THEN NULL ELSE phone END), '[^0-9]', '', 'g') WHEN length(regexp_replace((CASE WHEN phone IN {{null_tokens}} THEN NULL ELSE phone END), '[^0-9]', '', 'g')) = 11 AND regexp_replace((CASE WHEN phone IN {{null_tokens}} THEN NULL ELSE phone END), '[^0-9]', '', 'g') LIKE '1%' THEN '+' || regexp_replace((CASE WHEN phone IN {{null_tokens}} THEN NULL ELSE phone END), '[^0-9]', '', 'g') END) AS phone FROM customer_feed
