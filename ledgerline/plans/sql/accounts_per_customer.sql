-- Top five customers by OWNS edges.
SELECT c.customer_id, c.name AS customer_name, CAST(count(o.account_id) AS BIGINT) AS accounts_owned FROM {{customers}} c LEFT JOIN (SELECT DISTINCT customer_id, account_id, opened_at FROM {{account_rows}} WHERE account_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM {{customers}})) o ON o.customer_id = c.customer_id GROUP BY c.customer_id, c.name ORDER BY accounts_owned DESC, customer_name ASC NULLS LAST, c.customer_id LIMIT 5
