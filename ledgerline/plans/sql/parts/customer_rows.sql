-- Standardised customer rows.
(SELECT file_name, line_no, upper(regexp_replace((CASE WHEN customer_id IN {{null_tokens}} THEN NULL ELSE customer_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS customer_id, (CASE WHEN regexp_replace(regexp_replace((CASE WHEN name IN {{null_tokens}} THEN NULL ELSE name END), '{{white_space}}+', ' ', 'g'), '^{{white_space}}+|{{white_space}}+$', '', 'g') IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(regexp_replace(regexp_replace((CASE WHEN name IN {{null_tokens}} THEN NULL ELSE name END), '{{white_space}}+', ' ', 'g'), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '\p{L}+|\P{L}+'), lambda p: upper(p[1]) || lower(p[2:])), '') END) AS name, CAST{{birth_date}} AS dob, upper(regexp_replace((CASE WHEN kyc_status IN {{null_tokens}} THEN NULL ELSE kyc_status END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS kyc_status, lower(regexp_replace((CASE WHEN email IN {{null_tokens}} THEN NULL ELSE email END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS email, (CASE WHEN length(regexp_replace((CASE WHEN phone IN {{null_tokens}} THEN NULL ELSE phone END), '[^0-9]', '', 'g')) = 10 THEN '+1' || regexp_replace((CASE WHEN phone IN {{null_tokens}} THEN NULL ELSE phone END), '[^0-9]', '', 'g') WHEN length(regexp_replace((CASE WHEN phone IN {{null_tokens}} THEN NULL ELSE phone END), '[^0-9]', '', 'g')) = 11 AND regexp_replace((CASE WHEN phone IN {{null_tokens}} THEN NULL ELSE phone END), '[^0-9]', '', 'g') LIKE '1%' THEN '+' || regexp_replace((CASE WHEN phone IN {{null_tokens}} THEN NULL ELSE phone END), '[^0-9]', '', 'g') END) AS phone, regexp_replace(regexp_replace((CASE WHEN address IN {{null_tokens}} THEN NULL ELSE address END), '{{white_space}}+', ' ', 'g'), '^{{white_space}}+|{{white_space}}+$', '', 'g') AS address, (CASE WHEN replace(lower(regexp_replace((CASE WHEN country IN {{null_tokens}} THEN NULL ELSE country END), '^{{white_space}}+|{{white_space}}+$', '', 'g')), '.', '') IN ('usa', 'us', 'united states', 'u s a') THEN 'USA' ELSE regexp_replace((CASE WHEN country IN {{null_tokens}} THEN NULL ELSE country END), '^{{white_space}}+|{{white_space}}+$', '', 'g') END) AS country FROM customer_feed)
