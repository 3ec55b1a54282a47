-- The fact rows of the 2023-03 partition.
SELECT * FROM wh_txn
WHERE "timestamp" >= TIMESTAMP '2023-03-01 00:00:00' AND "timestamp" < TIMESTAMP '2023-04-01 00:00:00'
