-- Account dimension after merging the pending account files.
SELECT * FROM wh_account WHERE account_id NOT IN (SELECT account_id FROM (SELECT account_id, customer_id, type, CAST(balance AS DECIMAL(10,2)) AS balance, currency, status, opened_at, branch_id FROM {{account_winners}})) UNION ALL SELECT account_id, customer_id, type, CAST(balance AS DECIMAL(10,2)) AS balance, currency, status, opened_at, branch_id FROM {{account_winners}}
