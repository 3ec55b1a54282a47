-- Clean ids reconciled with a full warehouse build and the graph nodes.
WITH an AS {{account_nodes}}, q AS {{graph_txns}}, tn AS {{txn_nodes}} SELECT 'customer' AS entity, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_id AS id FROM {{customers}})) AS n_clean, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id AS id FROM (SELECT customer_id FROM {{customers_by_line}} WHERE customer_id NOT IN (SELECT key FROM (SELECT * FROM (SELECT 'customer' AS entity, file_name, line_no, customer_id AS key, list_sort{{customer_rules}} AS rules FROM {{customers_by_line}}) WHERE len(rules) > 0))))) AS n_warehouse, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT customer_id AS id FROM {{customers}})) AS n_graph, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_id AS id FROM {{customers}}) WHERE id NOT IN (SELECT id FROM (SELECT customer_id AS id FROM (SELECT customer_id FROM {{customers_by_line}} WHERE customer_id NOT IN (SELECT key FROM (SELECT * FROM (SELECT 'customer' AS entity, file_name, line_no, customer_id AS key, list_sort{{customer_rules}} AS rules FROM {{customers_by_line}}) WHERE len(rules) > 0)))))) AS missing_warehouse, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_id AS id FROM {{customers}}) WHERE id NOT IN (SELECT id FROM (SELECT customer_id AS id FROM {{customers}}))) AS missing_graph UNION ALL SELECT 'account' AS entity, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT account_id AS id FROM {{account_rows}} WHERE account_id IS NOT NULL)) AS n_clean, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT account_id AS id FROM (SELECT DISTINCT a.account_id FROM {{account_rows}} a JOIN (SELECT 'account' AS entity, file_name, line_no, account_id AS key, list_sort(list_distinct(list_filter([CASE WHEN account_id IS NULL THEN 'not_null:account_id' END, CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END, CASE WHEN octet_length(encode(account_id)) > 20 THEN 'too_long:account_id' END, CASE WHEN octet_length(encode(customer_id)) > 20 THEN 'too_long:customer_id' END, CASE WHEN octet_length(encode(type)) > 30 THEN 'too_long:type' END, CASE WHEN octet_length(encode(currency)) > 4 THEN 'too_long:currency' END, CASE WHEN octet_length(encode(status)) > 20 THEN 'too_long:status' END, CASE WHEN octet_length(encode(branch_id)) > 20 THEN 'too_long:branch_id' END, CASE WHEN balance IS NOT NULL AND TRY_CAST(balance AS DECIMAL(10,2)) IS NULL THEN 'too_wide:balance' END, CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM {{customers_by_line}} WHERE customer_id NOT IN (SELECT key FROM (SELECT * FROM (SELECT 'customer' AS entity, file_name, line_no, customer_id AS key, list_sort{{customer_rules}} AS rules FROM {{customers_by_line}}) WHERE len(rules) > 0))) THEN 'unknown_customer' END], lambda r: r IS NOT NULL))) AS rules FROM {{account_rows}}) r ON a.file_name = r.file_name AND a.line_no = r.line_no WHERE len(r.rules) = 0 AND a.account_id IS NOT NULL))) AS n_warehouse, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT account_id AS id FROM an)) AS n_graph, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT account_id AS id FROM {{account_rows}} WHERE account_id IS NOT NULL) WHERE id NOT IN (SELECT id FROM (SELECT account_id AS id FROM (SELECT DISTINCT a.account_id FROM {{account_rows}} a JOIN (SELECT 'account' AS entity, file_name, line_no, account_id AS key, list_sort(list_distinct(list_filter([CASE WHEN account_id IS NULL THEN 'not_null:account_id' END, CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END, CASE WHEN octet_length(encode(account_id)) > 20 THEN 'too_long:account_id' END, CASE WHEN octet_length(encode(customer_id)) > 20 THEN 'too_long:customer_id' END, CASE WHEN octet_length(encode(type)) > 30 THEN 'too_long:type' END, CASE WHEN octet_length(encode(currency)) > 4 THEN 'too_long:currency' END, CASE WHEN octet_length(encode(status)) > 20 THEN 'too_long:status' END, CASE WHEN octet_length(encode(branch_id)) > 20 THEN 'too_long:branch_id' END, CASE WHEN balance IS NOT NULL AND TRY_CAST(balance AS DECIMAL(10,2)) IS NULL THEN 'too_wide:balance' END, CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM {{customers_by_line}} WHERE customer_id NOT IN (SELECT key FROM (SELECT * FROM (SELECT 'customer' AS entity, file_name, line_no, customer_id AS key, list_sort{{customer_rules}} AS rules FROM {{customers_by_line}}) WHERE len(rules) > 0))) THEN 'unknown_customer' END], lambda r: r IS NOT NULL))) AS rules FROM {{account_rows}}) r ON a.file_name = r.file_name AND a.line_no = r.line_no WHERE len(r.rules) = 0 AND a.account_id IS NOT NULL)))) AS missing_warehouse, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT account_id AS id FROM {{account_rows}} WHERE account_id IS NOT NULL) WHERE id NOT IN (SELECT id FROM (SELECT account_id AS id FROM an))) AS missing_graph UNION ALL SELECT 'txn' AS entity, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT txn_id AS id FROM {{txns_lenient}} WHERE txn_id IS NOT NULL)) AS n_clean, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT txn_id AS id FROM (SELECT txn_id FROM (SELECT txn_id, arg_max_null(src_account_id, (file_name, line_no)) AS src_account_id, arg_max_null(dst_account_id, (file_name, line_no)) AS dest_account_id, arg_max_null(amount, (file_name, line_no)) AS amount, arg_max_null(currency, (file_name, line_no)) AS currency, arg_max_null(channel, (file_name, line_no)) AS channel, arg_max_null(ts, (file_name, line_no)) AS "timestamp", arg_max_null(status, (file_name, line_no)) AS status FROM (SELECT t.* FROM {{txns_lenient}} t JOIN (SELECT 'txn' AS entity, file_name, line_no, txn_id AS key, list_sort{{txn_rules}} AS rules FROM {{txns_lenient}}) r ON t.file_name = r.file_name AND t.line_no = r.line_no WHERE len(r.rules) = 0) GROUP BY txn_id)))) AS n_warehouse, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT txn_id AS id FROM tn)) AS n_graph, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT txn_id AS id FROM {{txns_lenient}} WHERE txn_id IS NOT NULL) WHERE id NOT IN (SELECT id FROM (SELECT txn_id AS id FROM (SELECT txn_id FROM (SELECT txn_id, arg_max_null(src_account_id, (file_name, line_no)) AS src_account_id, arg_max_null(dst_account_id, (file_name, line_no)) AS dest_account_id, arg_max_null(amount, (file_name, line_no)) AS amount, arg_max_null(currency, (file_name, line_no)) AS currency, arg_max_null(channel, (file_name, line_no)) AS channel, arg_max_null(ts, (file_name, line_no)) AS "timestamp", arg_max_null(status, (file_name, line_no)) AS status FROM (SELECT t.* FROM {{txns_lenient}} t JOIN (SELECT 'txn' AS entity, file_name, line_no, txn_id AS key, list_sort{{txn_rules}} AS rules FROM {{txns_lenient}}) r ON t.file_name = r.file_name AND t.line_no = r.line_no WHERE len(r.rules) = 0) GROUP BY txn_id))))) AS missing_warehouse, (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT txn_id AS id FROM {{txns_lenient}} WHERE txn_id IS NOT NULL) WHERE id NOT IN (SELECT id FROM (SELECT txn_id AS id FROM tn))) AS missing_graph
