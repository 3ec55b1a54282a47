-- Customer dimension after merging the pending customer files.
SELECT * FROM wh_customer WHERE customer_id NOT IN (SELECT customer_id FROM (SELECT customer_id, name, dob, kyc_status AS kyc, email, TRY_CAST(regexp_replace(phone, '[^0-9]', '', 'g') AS BIGINT) AS phone, address, country FROM {{pending_customers}} WHERE customer_id NOT IN (SELECT key FROM (SELECT * FROM (SELECT 'customer' AS entity, file_name, line_no, customer_id AS key, list_sort{{customer_rules}} AS rules FROM {{pending_customers}}) WHERE len(rules) > 0)))) UNION ALL SELECT customer_id, name, dob, kyc_status AS kyc, email, TRY_CAST(regexp_replace(phone, '[^0-9]', '', 'g') AS BIGINT) AS phone, address, country FROM {{pending_customers}} WHERE customer_id NOT IN (SELECT key FROM (SELECT * FROM (SELECT 'customer' AS entity, file_name, line_no, customer_id AS key, list_sort{{customer_rules}} AS rules FROM {{pending_customers}}) WHERE len(rules) > 0))
