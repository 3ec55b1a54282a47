-- Accounts whose owners are in more than one country.
SELECT o.account_id, CAST(count(DISTINCT c.country) AS BIGINT) AS n_countries FROM (SELECT DISTINCT customer_id, account_id, opened_at FROM {{account_rows}} WHERE account_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM {{customers}})) o JOIN {{customers}} c ON c.customer_id = o.customer_id WHERE c.country IS NOT NULL GROUP BY o.account_id HAVING count(DISTINCT c.country) > 1
