-- Amounts parsed to DECIMAL(18,2).
SELECT file_name, line_no, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(upper((CASE WHEN amount IN {{null_tokens}} THEN NULL ELSE amount END)), '$', ''), 'USD', ''), ',', ''), '^{{white_space}}+|{{white_space}}+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(replace(replace(replace(upper((CASE WHEN amount IN {{null_tokens}} THEN NULL ELSE amount END)), '$', ''), 'USD', ''), ',', ''), '^{{white_space}}+|{{white_space}}+$', '', 'g') AS DECIMAL(18,2)) END) AS amount FROM txn_feed
