-- Each customer's first record, if it has a name.
-- uses: customer_rows
SELECT cust_id, name, address, phone_number, postal_code, country, email,
       father_name, mother_name, occupation, education, nationality,
       regexp_full_match(phone_number, '[0-9]{10}') AS is_valid_phone,
       regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+') AS is_valid_email
FROM customer_rows
WHERE place = 1 AND COLUMNS(['cust_id', 'name']) IS NOT NULL
