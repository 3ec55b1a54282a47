-- Last pending account row that can be loaded, by account.
(SELECT account_id, arg_max_null(customer_id, (file_name, line_no)) AS customer_id, arg_max_null(type, (file_name, line_no)) AS type, arg_max_null(balance, (file_name, line_no)) AS balance, arg_max_null(currency, (file_name, line_no)) AS currency, arg_max_null(status, (file_name, line_no)) AS status, arg_max_null(opened_at, (file_name, line_no)) AS opened_at, arg_max_null(branch_id, (file_name, line_no)) AS branch_id FROM (SELECT DISTINCT * FROM (SELECT a.* FROM {{pending_account_rows}} a JOIN {{pending_account_rules}} r ON a.file_name = r.file_name AND a.line_no = r.line_no WHERE len(r.rules) = 0)) GROUP BY account_id)
