-- Every raw product record, cleaned, with its place among the records of its id.
SELECT *,
       row_number() OVER (PARTITION BY product_id ORDER BY schm_type, schm_code, product_desc) AS place,
       (schm_type IN ('SA', 'CA', 'FD', 'RD', 'LD')) IS TRUE AS is_valid
FROM (
    SELECT nullif(upper(product_id), '') AS product_id,
           upper(COLUMNS('schm_')),
           array_to_string(list_transform(
               regexp_extract_all(product_desc, '[\pL\pN]+|[^\pL\pN]+'),
               lambda run: upper(run[1]) || lower(run[2:])
           ), '') AS product_desc
    FROM (SELECT trim(COLUMNS(*), ' ') FROM bank_product)
)
