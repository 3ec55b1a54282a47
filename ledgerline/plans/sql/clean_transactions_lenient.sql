-- Lenient transactions, rows identical after cleaning collapsed to the first.
SELECT first(file_name ORDER BY file_name, line_no) AS file_name, first(line_no ORDER BY file_name, line_no) AS line_no, txn_id, src_account_id, dst_account_id, amount, currency, channel, ts, status FROM {{txn_rows}} GROUP BY ALL
