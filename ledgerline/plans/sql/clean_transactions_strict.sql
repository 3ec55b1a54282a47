-- Strict transactions between two strict accounts, complete rows only.
WITH sa AS {{accounts_strict}} SELECT file_name, line_no, txn_id, src_account_id, dst_account_id, amount, currency, channel, ts, status FROM (SELECT * FROM {{txns_strict}} t WHERE txn_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL AND src_account_id IN (SELECT account_id FROM sa) AND dst_account_id IN (SELECT account_id FROM sa))
