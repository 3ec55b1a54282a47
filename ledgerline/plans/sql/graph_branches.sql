-- OPENED_AT edges.
SELECT DISTINCT account_id, branch_id FROM {{account_rows}} WHERE account_id IS NOT NULL AND branch_id IS NOT NULL
