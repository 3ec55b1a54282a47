-- Every stored customer with each owned account, or one row with null account.
SELECT c.customer_id, c.name, a.account_id, a.type AS account_type
FROM wh_customer c
LEFT JOIN wh_account a ON a.customer_id = c.customer_id
