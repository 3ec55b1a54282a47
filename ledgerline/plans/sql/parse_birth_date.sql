-- Birth dates, year-first, month-first or compact.
SELECT file_name, line_no, CAST{{birth_date}} AS dob FROM customer_feed
