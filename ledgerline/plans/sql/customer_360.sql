-- Per stored customer: accounts owned, and the count and sum of money sent and received.
WITH owned AS (
  SELECT customer_id, COUNT(*) AS n FROM wh_account GROUP BY customer_id
), sent AS (
  SELECT a.customer_id, COUNT(*) AS n, SUM(t.amount) AS amt
  FROM wh_txn t JOIN wh_account a ON t.src_account_id = a.account_id GROUP BY a.customer_id
), received AS (
  SELECT a.customer_id, COUNT(*) AS n, SUM(t.amount) AS amt
  FROM wh_txn t JOIN wh_account a ON t.dest_account_id = a.account_id GROUP BY a.customer_id
)
SELECT c.customer_id, c.name,
       CAST(COALESCE(o.n, 0) AS BIGINT) AS n_accounts,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS n_sent,
       CAST(COALESCE(s.amt, 0) AS DECIMAL(28,2)) AS amt_sent,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS n_received,
       CAST(COALESCE(r.amt, 0) AS DECIMAL(28,2)) AS amt_received
FROM wh_customer c
LEFT JOIN owned o ON o.customer_id = c.customer_id
LEFT JOIN sent s ON s.customer_id = c.customer_id
LEFT JOIN received r ON r.customer_id = c.customer_id
