-- Stored transactions whose currency differs from the source or destination account's currency.
SELECT t.txn_id, t.currency AS txn_ccy, s.currency AS src_ccy, d.currency AS dest_ccy, t."timestamp"
FROM wh_txn t
JOIN wh_account s ON t.src_account_id = s.account_id
JOIN wh_account d ON t.dest_account_id = d.account_id
WHERE t.currency <> s.currency OR t.currency <> d.currency
