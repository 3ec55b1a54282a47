-- Clean rows of the whole feeds that break a warehouse load rule.
SELECT * FROM (SELECT 'customer' AS entity, file_name, line_no, customer_id AS key, list_sort{{customer_rules}} AS rules FROM {{customers_by_line}}) WHERE len(rules) > 0 UNION ALL SELECT * FROM (SELECT 'account' AS entity, file_name, line_no, account_id AS key, list_sort(list_distinct(list_filter([CASE WHEN account_id IS NULL THEN 'not_null:account_id' END, CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END, CASE WHEN octet_length(encode(account_id)) > 20 THEN 'too_long:account_id' END, CASE WHEN octet_length(encode(customer_id)) > 20 THEN 'too_long:customer_id' END, CASE WHEN octet_length(encode(type)) > 30 THEN 'too_long:type' END, CASE WHEN octet_length(encode(currency)) > 4 THEN 'too_long:currency' END, CASE WHEN octet_length(encode(status)) > 20 THEN 'too_long:status' END, CASE WHEN octet_length(encode(branch_id)) > 20 THEN 'too_long:branch_id' END, CASE WHEN balance IS NOT NULL AND TRY_CAST(balance AS DECIMAL(10,2)) IS NULL THEN 'too_wide:balance' END, CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM wh_customer UNION SELECT customer_id FROM {{customers}}) THEN 'unknown_customer' END], lambda r: r IS NOT NULL))) AS rules FROM {{account_rows}}) WHERE len(rules) > 0 UNION ALL SELECT * FROM (SELECT 'txn' AS entity, file_name, line_no, txn_id AS key, list_sort{{txn_rules}} AS rules FROM {{txns_lenient}}) WHERE len(rules) > 0
