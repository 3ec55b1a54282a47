-- Rows of every node and edge table.
SELECT 'node' AS kind, label AS name, CAST(count(*) AS BIGINT) AS n FROM (WITH an AS {{account_nodes}}, q AS {{graph_txns}}, tn AS {{txn_nodes}} SELECT 'Customer' AS label, customer_id AS id FROM {{customers}} UNION ALL SELECT 'Account', account_id FROM an UNION ALL SELECT 'Transaction', txn_id FROM tn UNION ALL SELECT DISTINCT 'Branch', branch_id FROM {{account_rows}} WHERE account_id IS NOT NULL AND branch_id IS NOT NULL UNION ALL SELECT DISTINCT 'Country', country FROM {{customers}} WHERE country IS NOT NULL UNION ALL SELECT DISTINCT 'Channel', channel FROM {{txns_lenient}} WHERE channel IS NOT NULL UNION ALL SELECT DISTINCT 'Currency', currency FROM {{account_rows}} WHERE account_id IS NOT NULL AND currency IS NOT NULL) GROUP BY label UNION ALL SELECT 'edge', type, count(*) FROM (WITH an AS {{account_nodes}}, q AS {{graph_txns}}, tn AS {{txn_nodes}} SELECT 'OWNS' AS type, 'Customer' AS src_label, customer_id AS src_id, 'Account' AS dst_label, account_id AS dst_id, NULL::VARCHAR AS txn_id, opened_at AS created_at FROM (SELECT DISTINCT customer_id, account_id, opened_at FROM {{account_rows}} WHERE account_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM {{customers}})) UNION ALL SELECT DISTINCT 'SENT', 'Account', src_account_id, 'Transaction', txn_id, NULL, NULL::TIMESTAMP FROM q UNION ALL SELECT DISTINCT 'TO', 'Transaction', txn_id, 'Account', dst_account_id, NULL, NULL::TIMESTAMP FROM q UNION ALL SELECT DISTINCT 'TRANSFERS_TO', 'Account', src_account_id, 'Account', dst_account_id, txn_id, NULL::TIMESTAMP FROM q UNION ALL SELECT DISTINCT 'OPENED_AT', 'Account', account_id, 'Branch', branch_id, NULL, NULL::TIMESTAMP FROM {{account_rows}} WHERE account_id IS NOT NULL AND branch_id IS NOT NULL UNION ALL SELECT 'IN_COUNTRY', 'Customer', customer_id, 'Country', country, NULL, NULL::TIMESTAMP FROM {{customers}} WHERE country IS NOT NULL UNION ALL SELECT DISTINCT 'VIA_CHANNEL', 'Transaction', txn_id, 'Channel', channel, NULL, NULL::TIMESTAMP FROM {{txns_lenient}} WHERE channel IS NOT NULL AND txn_id IN (SELECT txn_id FROM tn) UNION ALL SELECT DISTINCT 'USES_CURRENCY', 'Account', account_id, 'Currency', currency, NULL, NULL::TIMESTAMP FROM {{account_rows}} WHERE account_id IS NOT NULL AND currency IS NOT NULL UNION ALL SELECT DISTINCT 'DENOMINATED_IN', 'Transaction', txn_id, 'Currency', currency, NULL, NULL::TIMESTAMP FROM {{txns_lenient}} WHERE txn_id IN (SELECT txn_id FROM tn) AND currency IN (SELECT currency FROM {{account_rows}} WHERE account_id IS NOT NULL)) GROUP BY type
