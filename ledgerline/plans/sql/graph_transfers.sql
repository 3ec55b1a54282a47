-- TRANSFERS_TO edges, one per transaction between two accounts.
WITH an AS {{account_nodes}}, q AS {{graph_txns}}, tn AS {{txn_nodes}} SELECT src_account_id, dst_account_id, txn_id, arg_max_null(amount, (file_name, line_no)) AS amount, arg_max_null(currency, (file_name, line_no)) AS currency, arg_max_null(status, (file_name, line_no)) AS status FROM q GROUP BY src_account_id, dst_account_id, txn_id
