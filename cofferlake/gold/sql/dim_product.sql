-- Products with the category and group of their scheme.
-- uses: stg_product
SELECT *
FROM stg_product
JOIN (
    VALUES ('SA', 'Savings', 'CASA'),
           ('CA', 'Current', 'CASA'),
           ('FD', 'Fixed Deposit', 'TERM_DEPOSIT'),
           ('RD', 'Recurring Deposit', 'TERM_DEPOSIT'),
           ('LD', 'Loan', 'LOAN')
) AS schemes(schm_type, product_category, product_group) USING (schm_type)
