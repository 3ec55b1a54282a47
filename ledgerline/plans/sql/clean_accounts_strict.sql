-- Strict accounts of clean customers, repeats collapsed.
SELECT file_name, line_no, account_id, customer_id, type, currency, balance, status, opened_at, branch_id FROM {{accounts_strict}}
