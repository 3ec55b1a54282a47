-- E-mail addresses stripped and lower-cased.
SELECT file_name, line_no, lower(regexp_replace((CASE WHEN email IN {{null_tokens}} THEN NULL ELSE email END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS email FROM customer_feed
