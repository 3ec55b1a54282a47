-- Customer names and addresses with white space squeezed.
SELECT file_name, line_no, regexp_replace(regexp_replace((CASE WHEN name IN {{null_tokens}} THEN NULL ELSE name END), '{{white_space}}+', ' ', 'g'), '^{{white_space}}+|{{white_space}}+$', '', 'g') AS name, regexp_replace(regexp_replace((CASE WHEN address IN {{null_tokens}} THEN NULL ELSE address END), '{{white_space}}+', ' ', 'g'), '^{{white_space}}+|{{white_space}}+$', '', 'g') AS address FROM customer_feed
