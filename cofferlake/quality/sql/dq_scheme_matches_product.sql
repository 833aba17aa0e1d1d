-- The accounts whose scheme type is not known to be their product's.
-- uses: stg_account
SELECT account_id, product_id, schm_type AS account_scheme_type, product_schm_type AS product_scheme_type
FROM stg_account
WHERE is_schm_type_consistent IS NOT TRUE
