-- Every fact row with its monthly partition; times before 2020 share 2019-12-01.
SELECT *, CASE WHEN "timestamp" < TIMESTAMP '2020-01-01 00:00:00' THEN DATE '2019-12-01'
               ELSE CAST(date_trunc('month', "timestamp") AS DATE) END AS txn_month
FROM wh_txn
