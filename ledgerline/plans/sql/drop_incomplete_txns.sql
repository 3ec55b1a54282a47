-- Strict transactions, repeats collapsed, without incomplete rows.
SELECT * FROM {{txns_strict}} WHERE txn_id IS NOT NULL AND src_account_id IS NOT NULL AND dst_account_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL
