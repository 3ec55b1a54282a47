-- Account nodes and OWNS edges.
WITH an AS {{account_nodes}}, q AS {{graph_txns}}, tn AS {{txn_nodes}} SELECT 'node' AS kind, account_id, NULL::VARCHAR AS customer_id, NULL::TIMESTAMP AS opened_at, type, currency, status FROM an UNION ALL SELECT 'edge', account_id, customer_id, opened_at, NULL, NULL, NULL FROM (SELECT DISTINCT customer_id, account_id, opened_at FROM {{account_rows}} WHERE account_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM {{customers}}))
