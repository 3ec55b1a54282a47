-- Date of birth.
(CASE WHEN regexp_full_match(regexp_replace((CASE WHEN dob IN {{null_tokens}} THEN NULL ELSE dob END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(regexp_replace((CASE WHEN dob IN {{null_tokens}} THEN NULL ELSE dob END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '%Y-%m-%d') WHEN regexp_full_match(regexp_replace((CASE WHEN dob IN {{null_tokens}} THEN NULL ELSE dob END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(regexp_replace((CASE WHEN dob IN {{null_tokens}} THEN NULL ELSE dob END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '%m/%d/%Y') WHEN regexp_full_match(regexp_replace((CASE WHEN dob IN {{null_tokens}} THEN NULL ELSE dob END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[0-9]{8}') THEN try_strptime(regexp_replace((CASE WHEN dob IN {{null_tokens}} THEN NULL ELSE dob END), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '%Y%m%d') END AS DATE)
