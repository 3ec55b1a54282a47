-- Currency mismatches among transactions between 1970-01-01 and 2023-09-12 23:59:59 inclusive.
SELECT t.txn_id, t.currency AS txn_ccy, s.currency AS src_ccy, d.currency AS dest_ccy, t."timestamp"
FROM wh_txn t
JOIN wh_account s ON t.src_account_id = s.account_id
JOIN wh_account d ON t.dest_account_id = d.account_id
WHERE t."timestamp" BETWEEN TIMESTAMP '1970-01-01 00:00:00' AND TIMESTAMP '2023-09-12 23:59:59'
  AND (t.currency <> s.currency OR t.currency <> d.currency)
