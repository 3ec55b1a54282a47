-- IN_COUNTRY edges.
SELECT customer_id, country FROM {{customers}} WHERE country IS NOT NULL
