-- Null or repeated keys in the stored tables and the lenient clean batches.
SELECT 'wh_customer' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT * FROM wh_customer) GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1 UNION ALL SELECT 'wh_account' AS table_name, account_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT * FROM wh_account) GROUP BY account_id HAVING account_id IS NULL OR count(*) > 1 UNION ALL SELECT 'wh_txn' AS table_name, txn_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM (SELECT * FROM wh_txn) GROUP BY txn_id HAVING txn_id IS NULL OR count(*) > 1 UNION ALL SELECT 'clean_accounts_lenient' AS table_name, account_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM {{account_rows}} GROUP BY account_id HAVING account_id IS NULL OR count(*) > 1 UNION ALL SELECT 'clean_transactions_lenient' AS table_name, txn_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM {{txns_lenient}} GROUP BY txn_id HAVING txn_id IS NULL OR count(*) > 1
