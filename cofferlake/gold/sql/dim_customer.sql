-- Customers without their parents' names.
-- uses: stg_customer
SELECT * EXCLUDE (father_name, mother_name) FROM stg_customer
