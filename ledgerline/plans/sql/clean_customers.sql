-- One row per customer, each column its first non-null value in feed order.
SELECT customer_id, first(name ORDER BY file_name, line_no) FILTER (WHERE name IS NOT NULL) AS name, first(dob ORDER BY file_name, line_no) FILTER (WHERE dob IS NOT NULL) AS dob, first(kyc_status ORDER BY file_name, line_no) FILTER (WHERE kyc_status IS NOT NULL) AS kyc_status, first(email ORDER BY file_name, line_no) FILTER (WHERE email IS NOT NULL) AS email, first(phone ORDER BY file_name, line_no) FILTER (WHERE phone IS NOT NULL) AS phone, first(address ORDER BY file_name, line_no) FILTER (WHERE address IS NOT NULL) AS address, first(country ORDER BY file_name, line_no) FILTER (WHERE country IS NOT NULL) AS country FROM {{customer_rows}} WHERE customer_id IS NOT NULL GROUP BY customer_id
