-- Account status with NONE turned into null.
SELECT file_name, line_no, nullif(upper(regexp_replace((CASE WHEN status IN {{null_tokens}} THEN NULL ELSE status END), '^{{white_space}}+|{{white_space}}+$', '', 'g')), 'NONE') AS status FROM account_feed
