-- Rows before, inserted, updated, rejected and after, per table, for one full load.
SELECT entity, n_before, n_inserted, n_updated, n_rejected, n_before + n_inserted AS n_after FROM (SELECT 'customer' AS entity, (SELECT CAST(count(*) AS BIGINT) FROM wh_customer) AS n_before, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM (SELECT customer_id, name, dob, kyc_status AS kyc, email, TRY_CAST(regexp_replace(phone, '[^0-9]', '', 'g') AS BIGINT) AS phone, address, country FROM {{pending_customers}} WHERE customer_id NOT IN (SELECT key FROM (SELECT * FROM (SELECT 'customer' AS entity, file_name, line_no, customer_id AS key, list_sort{{customer_rules}} AS rules FROM {{pending_customers}}) WHERE len(rules) > 0)))) WHERE customer_id NOT IN (SELECT customer_id FROM wh_customer)) AS n_inserted, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id FROM (SELECT customer_id, name, dob, kyc_status AS kyc, email, TRY_CAST(regexp_replace(phone, '[^0-9]', '', 'g') AS BIGINT) AS phone, address, country FROM {{pending_customers}} WHERE customer_id NOT IN (SELECT key FROM (SELECT * FROM (SELECT 'customer' AS entity, file_name, line_no, customer_id AS key, list_sort{{customer_rules}} AS rules FROM {{pending_customers}}) WHERE len(rules) > 0)))) WHERE customer_id IN (SELECT customer_id FROM wh_customer)) AS n_updated, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT * FROM (SELECT 'customer' AS entity, file_name, line_no, customer_id AS key, list_sort{{customer_rules}} AS rules FROM {{pending_customers}}) WHERE len(rules) > 0)) AS n_rejected UNION ALL SELECT 'account' AS entity, (SELECT CAST(count(*) AS BIGINT) FROM wh_account) AS n_before, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT account_id, customer_id, type, CAST(balance AS DECIMAL(10,2)) AS balance, currency, status, opened_at, branch_id FROM {{account_winners}}) WHERE account_id NOT IN (SELECT account_id FROM wh_account)) AS n_inserted, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT account_id, customer_id, type, CAST(balance AS DECIMAL(10,2)) AS balance, currency, status, opened_at, branch_id FROM {{account_winners}}) WHERE account_id IN (SELECT account_id FROM wh_account)) AS n_updated, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT * FROM {{pending_account_rules}} WHERE len(rules) > 0)) AS n_rejected UNION ALL SELECT 'txn' AS entity, (SELECT CAST(count(*) AS BIGINT) FROM wh_txn) AS n_before, (SELECT CAST(count(*) AS BIGINT) FROM {{txn_winners}} WHERE txn_id NOT IN (SELECT txn_id FROM wh_txn)) AS n_inserted, (SELECT CAST(count(*) AS BIGINT) FROM {{txn_winners}} WHERE txn_id IN (SELECT txn_id FROM wh_txn)) AS n_updated, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT * FROM (SELECT 'txn' AS entity, file_name, line_no, txn_id AS key, list_sort{{txn_rules}} AS rules FROM {{pending_txns}}) WHERE len(rules) > 0)) AS n_rejected)
