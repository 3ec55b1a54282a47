-- Paths Account SENT Transaction TO Account between different account currencies.
WITH an AS {{account_nodes}}, q AS {{graph_txns}}, tn AS {{txn_nodes}} , s AS (SELECT DISTINCT src_account_id, txn_id FROM q), t AS (SELECT DISTINCT txn_id, dst_account_id FROM q) SELECT s.txn_id, s.src_account_id, t.dst_account_id, a.currency AS src_ccy, b.currency AS dst_ccy FROM s JOIN t ON s.txn_id = t.txn_id JOIN an a ON a.account_id = s.src_account_id JOIN an b ON b.account_id = t.dst_account_id WHERE a.currency IS NOT NULL AND b.currency IS NOT NULL AND a.currency <> b.currency
