-- Rows of each strict clean table.
WITH sa AS {{accounts_strict}} SELECT 'customer' AS entity, CAST(count(*) AS BIGINT) AS n_rows FROM {{customers}} UNION ALL SELECT 'account', count(*) FROM sa UNION ALL SELECT 'txn', count(*) FROM (SELECT * FROM {{txns_strict}} t WHERE txn_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL AND src_account_id IN (SELECT account_id FROM sa) AND dst_account_id IN (SELECT account_id FROM sa))
