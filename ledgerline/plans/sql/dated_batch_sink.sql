-- Lenient clean transactions with the batch date of their file.
SELECT t.file_name, t.line_no, b.batch_date, t.txn_id, t.src_account_id, t.dst_account_id, t.amount, t.currency, t.channel, t.ts, t.status FROM {{txns_lenient}} t LEFT JOIN (SELECT file_name, min(batch_date) AS batch_date FROM landing_files GROUP BY file_name) b ON t.file_name = b.file_name
