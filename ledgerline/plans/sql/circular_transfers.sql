-- Rings of two or three transfers in order of time that end at the account where they began.
WITH moves AS (
  SELECT txn_id, src_account_id AS src, dest_account_id AS dest, "timestamp" AS at
  FROM wh_txn WHERE src_account_id <> dest_account_id AND "timestamp" <> TIMESTAMP '1970-01-01 00:00:00')
SELECT a.txn_id AS txn_1, b.txn_id AS txn_2, NULL::VARCHAR AS txn_3, a.src AS account_1, b.src AS account_2,
       NULL::VARCHAR AS account_3, a.at AS started_at, b.at AS returned_at
FROM moves a JOIN moves b ON b.src = a.dest AND b.dest = a.src AND b.at > a.at
UNION ALL
SELECT a.txn_id, b.txn_id, c.txn_id, a.src, b.src, c.src, a.at, c.at
FROM moves a JOIN moves b ON b.src = a.dest AND b.dest <> a.src AND b.at > a.at
JOIN moves c ON c.src = b.dest AND c.dest = a.src AND c.at > b.at
