-- Clean account rows whose owner is missing or unknown.
SELECT file_name, line_no, account_id, customer_id FROM {{account_rows}} WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM wh_customer UNION SELECT customer_id FROM {{customers}})
