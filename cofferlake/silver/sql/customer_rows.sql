-- Every raw customer record, cleaned, with its place among the records of its id.
SELECT *,
       row_number() OVER (
           PARTITION BY cust_id
           ORDER BY name, email, phone_number, address, postal_code, country,
                    father_name, mother_name, occupation, education, nationality
       ) AS place
FROM (
    SELECT nullif(upper(cust_id), '') AS cust_id,
           array_to_string(regexp_extract_all(phone_number, '[0-9]'), '') AS phone_number,
           lower(email) AS email,
           address, postal_code, education,
           array_to_string(list_transform(
               regexp_extract_all(COLUMNS('name|country|occupation|nationality'), '[\pL\pN]+|[^\pL\pN]+'),
               lambda run: upper(run[1]) || lower(run[2:])
           ), '')
    FROM (
        SELECT trim(COLUMNS(* EXCLUDE (country, occupation, education, nationality)), ' '),
               ifnull(trim(COLUMNS('country|occupation|education|nationality'), ' '), 'Unknown')
        FROM bank_customer
    )
)
