-- The account states that have an id, in the columns of Silver and with their delivery time, place and validity.
-- uses: account_rows, stg_product
SELECT state.*,
       acct_cls_flg = 'Y' AS is_closed,
       product.schm_type AS product_schm_type,
       state.schm_type = product_schm_type AS is_schm_type_consistent
FROM account_rows AS state LEFT JOIN stg_product AS product USING (product_id)
WHERE account_id IS NOT NULL
