-- Labels and ids held by more than one node.
SELECT label, id, CAST(count(*) AS BIGINT) AS n_nodes FROM (WITH an AS {{account_nodes}}, q AS {{graph_txns}}, tn AS {{txn_nodes}} SELECT 'Customer' AS label, customer_id AS id FROM {{customers}} UNION ALL SELECT 'Account', account_id FROM an UNION ALL SELECT 'Transaction', txn_id FROM tn UNION ALL SELECT DISTINCT 'Branch', branch_id FROM {{account_rows}} WHERE account_id IS NOT NULL AND branch_id IS NOT NULL UNION ALL SELECT DISTINCT 'Country', country FROM {{customers}} WHERE country IS NOT NULL UNION ALL SELECT DISTINCT 'Channel', channel FROM {{txns_lenient}} WHERE channel IS NOT NULL UNION ALL SELECT DISTINCT 'Currency', currency FROM {{account_rows}} WHERE account_id IS NOT NULL AND currency IS NOT NULL) GROUP BY label, id HAVING count(*) > 1
