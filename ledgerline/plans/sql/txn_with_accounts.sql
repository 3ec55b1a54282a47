-- Transactions with both accounts' currencies and owners; unknown endpoints drop out.
SELECT t.txn_id, t.src_account_id, t.dest_account_id, t.amount, t."timestamp", t.currency AS txn_ccy,
       s.currency AS src_ccy, d.currency AS dest_ccy, s.customer_id AS src_customer_id,
       d.customer_id AS dest_customer_id
FROM wh_txn t
JOIN wh_account s ON t.src_account_id = s.account_id
JOIN wh_account d ON t.dest_account_id = d.account_id
