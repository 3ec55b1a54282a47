-- Latest properties of each account.
(SELECT account_id, arg_max_null(type, (file_name, line_no)) AS type, arg_max_null(currency, (file_name, line_no)) AS currency, arg_max_null(status, (file_name, line_no)) AS status FROM {{account_rows}} WHERE account_id IS NOT NULL GROUP BY account_id)
