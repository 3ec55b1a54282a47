-- Fact rows between 1970-01-01 and 2023-09-12 23:59:59 inclusive.
SELECT * FROM wh_txn
WHERE "timestamp" BETWEEN TIMESTAMP '1970-01-01 00:00:00' AND TIMESTAMP '2023-09-12 23:59:59'
