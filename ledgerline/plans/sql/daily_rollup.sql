-- Sum and row count per calendar day and currency, earliest day first.
SELECT CAST("timestamp" AS DATE) AS txn_day, currency,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amt, CAST(COUNT(*) AS BIGINT) AS txn_cnt
FROM wh_txn
GROUP BY 1, 2
ORDER BY txn_day ASC NULLS LAST, txn_cnt DESC, currency ASC NULLS LAST
