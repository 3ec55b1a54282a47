-- Strict clean transactions as exported text: plain amounts and UTC Z times.
WITH sa AS {{accounts_strict}} SELECT txn_id, src_account_id, dst_account_id, CAST(amount AS VARCHAR) AS amount, nullif(currency, '') AS currency, nullif(channel, '') AS channel, strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS ts, nullif(status, '') AS status FROM (SELECT * FROM {{txns_strict}} t WHERE txn_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL AND src_account_id IN (SELECT account_id FROM sa) AND dst_account_id IN (SELECT account_id FROM sa))
