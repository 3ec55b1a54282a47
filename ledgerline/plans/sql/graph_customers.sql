-- Customer nodes.
SELECT customer_id, name, dob, kyc_status AS kyc, email, phone, address FROM {{customers}}
