-- Accounts that money of blocked customers can have reached, by following every trail.
WITH RECURSIVE moves AS (
  SELECT DISTINCT src_account_id AS src, dest_account_id AS dest, "timestamp" AS at
  FROM wh_txn WHERE "timestamp" <> TIMESTAMP '1970-01-01 00:00:00'),
blocked AS (
  SELECT account_id FROM wh_account WHERE customer_id IN (SELECT customer_id FROM wh_customer WHERE kyc = 'BLOCKED')),
trail AS (
  SELECT account_id, TIMESTAMP '0001-01-01 00:00:00' AS at, 0 AS hops FROM blocked
  UNION
  SELECT m.dest, m.at, t.hops + 1 FROM trail t JOIN moves m ON m.src = t.account_id AND m.at > t.at)
SELECT t.account_id, any_value(a.customer_id) AS customer_id, min(t.at) AS first_reached_at, min(t.hops) AS min_hops
FROM trail t LEFT JOIN wh_account a USING (account_id)
WHERE t.account_id NOT IN (SELECT account_id FROM blocked)
GROUP BY t.account_id
