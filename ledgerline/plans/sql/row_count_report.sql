-- Raw rows read and lenient clean rows, per entity.
SELECT 'customer' AS entity, (SELECT CAST(count(*) AS BIGINT) FROM customer_feed) AS n_raw, (SELECT CAST(count(*) AS BIGINT) FROM {{customers}}) AS n_clean UNION ALL SELECT 'account', (SELECT count(*) FROM account_feed), (SELECT count(*) FROM account_feed) UNION ALL SELECT 'txn', (SELECT count(*) FROM txn_feed), (SELECT count(*) FROM {{txns_lenient}})
