-- Last pending transaction row that can be loaded, by transaction.
(SELECT txn_id, arg_max_null(src_account_id, (file_name, line_no)) AS src_account_id, arg_max_null(dst_account_id, (file_name, line_no)) AS dest_account_id, arg_max_null(amount, (file_name, line_no)) AS amount, arg_max_null(currency, (file_name, line_no)) AS currency, arg_max_null(channel, (file_name, line_no)) AS channel, arg_max_null(ts, (file_name, line_no)) AS "timestamp", arg_max_null(status, (file_name, line_no)) AS status FROM (SELECT t.* FROM {{pending_txns}} t JOIN (SELECT 'txn' AS entity, file_name, line_no, txn_id AS key, list_sort{{txn_rules}} AS rules FROM {{pending_txns}}) r ON t.file_name = r.file_name AND t.line_no = r.line_no WHERE len(r.rules) = 0) GROUP BY txn_id)
