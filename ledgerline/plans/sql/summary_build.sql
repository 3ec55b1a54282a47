-- Daily summary: amount sum, row count and non-null amount count per day and currency.
SELECT CAST("timestamp" AS DATE) AS txn_day, currency,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amt, CAST(COUNT(*) AS BIGINT) AS txn_cnt,
       CAST(COUNT(amount) AS BIGINT) AS amt_cnt
FROM wh_txn
GROUP BY 1, 2
