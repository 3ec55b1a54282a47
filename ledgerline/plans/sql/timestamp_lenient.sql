-- Transaction times as wall clocks; unreadable ones become the epoch.
SELECT file_name, line_no, coalesce({{txn_time}}, TIMESTAMP '1970-01-01 00:00:00') AS ts FROM txn_feed
