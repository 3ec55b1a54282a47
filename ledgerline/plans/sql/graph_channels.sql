-- Channel nodes and VIA_CHANNEL edges.
WITH an AS {{account_nodes}}, q AS {{graph_txns}}, tn AS {{txn_nodes}} SELECT DISTINCT 'node' AS kind, NULL::VARCHAR AS txn_id, channel FROM {{txns_lenient}} WHERE channel IS NOT NULL UNION ALL SELECT DISTINCT 'edge', txn_id, channel FROM {{txns_lenient}} WHERE channel IS NOT NULL AND txn_id IN (SELECT txn_id FROM tn)
