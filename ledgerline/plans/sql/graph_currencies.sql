-- USES_CURRENCY edges.
SELECT DISTINCT account_id, currency FROM {{account_rows}} WHERE account_id IS NOT NULL AND currency IS NOT NULL
