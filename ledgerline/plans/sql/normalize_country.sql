-- Countries with every United States spelling turned into USA.
SELECT file_name, line_no, (CASE WHEN replace(lower(regexp_replace((CASE WHEN country IN {{null_tokens}} THEN NULL ELSE country END), '^{{white_space}}+|{{white_space}}+$', '', 'g')), '.', '') IN ('usa', 'us', 'united states', 'u s a') THEN 'USA' ELSE regexp_replace((CASE WHEN country IN {{null_tokens}} THEN NULL ELSE country END), '^{{white_space}}+|{{white_space}}+$', '', 'g') END) AS country FROM customer_feed
