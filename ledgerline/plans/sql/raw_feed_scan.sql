-- Transaction feed rows as text with null tokens applied and the file batch date.
SELECT f.file_name, f.line_no, b.batch_date, (CASE WHEN f.txn_id IN {{null_tokens}} THEN NULL ELSE f.txn_id END) AS txn_id, (CASE WHEN f.src_account_id IN {{null_tokens}} THEN NULL ELSE f.src_account_id END) AS src_account_id, (CASE WHEN f.dst_account_id IN {{null_tokens}} THEN NULL ELSE f.dst_account_id END) AS dst_account_id, (CASE WHEN f.amount IN {{null_tokens}} THEN NULL ELSE f.amount END) AS amount, (CASE WHEN f.currency IN {{null_tokens}} THEN NULL ELSE f.currency END) AS currency, (CASE WHEN f.channel IN {{null_tokens}} THEN NULL ELSE f.channel END) AS channel, (CASE WHEN f.ts IN {{null_tokens}} THEN NULL ELSE f.ts END) AS ts, (CASE WHEN f.status IN {{null_tokens}} THEN NULL ELSE f.status END) AS status FROM txn_feed f LEFT JOIN (SELECT file_name, min(batch_date) AS batch_date FROM landing_files GROUP BY file_name) b ON f.file_name = b.file_name
