-- Top ten customers by amount sent from owned accounts.
WITH an AS {{account_nodes}}, q AS {{graph_txns}}, tn AS {{txn_nodes}} , s AS (SELECT DISTINCT src_account_id, txn_id FROM q) SELECT o.customer_id, c.name, CAST(sum(coalesce(tn.amount, 0)) AS DECIMAL(28,2)) AS total_txn FROM (SELECT DISTINCT customer_id, account_id, opened_at FROM {{account_rows}} WHERE account_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM {{customers}})) o JOIN s ON s.src_account_id = o.account_id JOIN tn ON tn.txn_id = s.txn_id LEFT JOIN {{customers}} c ON c.customer_id = o.customer_id GROUP BY o.customer_id, c.name ORDER BY total_txn DESC, o.customer_id LIMIT 10
