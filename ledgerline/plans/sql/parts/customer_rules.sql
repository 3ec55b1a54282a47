-- Load rules that a customer breaks.
(list_distinct(list_filter([CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END, CASE WHEN octet_length(encode(customer_id)) > 20 THEN 'too_long:customer_id' END, CASE WHEN octet_length(encode(name)) > 200 THEN 'too_long:name' END, CASE WHEN octet_length(encode(kyc_status)) > 20 THEN 'too_long:kyc_status' END, CASE WHEN octet_length(encode(email)) > 200 THEN 'too_long:email' END, CASE WHEN octet_length(encode(address)) > 400 THEN 'too_long:address' END, CASE WHEN octet_length(encode(country)) > 60 THEN 'too_long:country' END], lambda r: r IS NOT NULL)))
