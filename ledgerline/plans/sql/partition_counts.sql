-- Fact rows per monthly partition, in partition order.
SELECT txn_month, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM (SELECT CASE WHEN "timestamp" < TIMESTAMP '2020-01-01 00:00:00' THEN DATE '2019-12-01'
                  ELSE CAST(date_trunc('month', "timestamp") AS DATE) END AS txn_month
      FROM wh_txn)
GROUP BY txn_month
ORDER BY txn_month NULLS LAST
