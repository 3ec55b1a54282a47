-- Load rules that a transaction breaks.
(list_distinct(list_filter([CASE WHEN txn_id IS NULL THEN 'not_null:txn_id' END, CASE WHEN src_account_id IS NULL THEN 'not_null:src_account_id' END, CASE WHEN dst_account_id IS NULL THEN 'not_null:dst_account_id' END, CASE WHEN octet_length(encode(txn_id)) > 30 THEN 'too_long:txn_id' END, CASE WHEN octet_length(encode(src_account_id)) > 20 THEN 'too_long:src_account_id' END, CASE WHEN octet_length(encode(dst_account_id)) > 20 THEN 'too_long:dst_account_id' END, CASE WHEN octet_length(encode(currency)) > 10 THEN 'too_long:currency' END, CASE WHEN octet_length(encode(channel)) > 30 THEN 'too_long:channel' END, CASE WHEN octet_length(encode(status)) > 20 THEN 'too_long:status' END], lambda r: r IS NOT NULL)))
