-- Latest properties of each transaction between known accounts.
(SELECT txn_id, arg_max_null(amount, (file_name, line_no)) AS amount, arg_max_null(currency, (file_name, line_no)) AS currency, arg_max_null(ts, (file_name, line_no)) AS ts, arg_max_null(channel, (file_name, line_no)) AS channel, arg_max_null(status, (file_name, line_no)) AS status FROM q GROUP BY txn_id)
