-- Transaction and account ids of the transaction feed, stripped and upper-cased.
SELECT file_name, line_no, upper(regexp_replace((CASE WHEN txn_id IN {{null_tokens}} THEN NULL ELSE txn_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS txn_id, upper(regexp_replace((CASE WHEN src_account_id IN {{null_tokens}} THEN NULL ELSE src_account_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS src_account_id, upper(regexp_replace((CASE WHEN dst_account_id IN {{null_tokens}} THEN NULL ELSE dst_account_id END), '^{{white_space}}+|{{white_space}}+$', '', 'g')) AS dst_account_id FROM txn_feed
