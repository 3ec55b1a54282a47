-- Transactions between known accounts.
(SELECT * FROM {{txns_lenient}} WHERE txn_id IS NOT NULL AND src_account_id IN (SELECT account_id FROM an) AND dst_account_id IN (SELECT account_id FROM an))
