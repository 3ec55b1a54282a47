-- Signed old and new values of fact rows the pending upsert inserts or changes.
WITH w AS {{txn_winners}}, j AS (SELECT w.txn_id, w."timestamp" AS nt, w.currency AS nc, w.amount AS na, s.txn_id AS sid, s."timestamp" AS ot, s.currency AS oc, s.amount AS oa FROM w LEFT JOIN wh_txn s ON w.txn_id = s.txn_id WHERE s.txn_id IS NULL OR nt IS DISTINCT FROM ot OR nc IS DISTINCT FROM oc OR na IS DISTINCT FROM oa) SELECT txn_id, 1 AS sign, nt AS "timestamp", nc AS currency, na AS amount FROM j UNION ALL SELECT txn_id, -1, ot, oc, oa FROM j WHERE sid IS NOT NULL
