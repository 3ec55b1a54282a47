-- Transaction nodes with SENT and TO edges.
WITH an AS {{account_nodes}}, q AS {{graph_txns}}, tn AS {{txn_nodes}} SELECT 'node' AS kind, txn_id, NULL::VARCHAR AS src_account_id, NULL::VARCHAR AS dst_account_id, amount, currency, ts, channel, status FROM tn UNION ALL SELECT DISTINCT 'SENT', txn_id, src_account_id, NULL, NULL::DECIMAL(18,2), NULL, NULL::TIMESTAMP, NULL, NULL FROM q UNION ALL SELECT DISTINCT 'TO', txn_id, NULL, dst_account_id, NULL::DECIMAL(18,2), NULL, NULL::TIMESTAMP, NULL, NULL FROM q
