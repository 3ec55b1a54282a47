-- Channel and status codes, stripped and upper-cased.
SELECT file_name, line_no, upper(regexp_replace((CASE WHEN channel IN {{null_tokens}} THEN NULL ELSE channel END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS channel, upper(regexp_replace((CASE WHEN status IN {{null_tokens}} THEN NULL ELSE status END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS status FROM txn_feed
