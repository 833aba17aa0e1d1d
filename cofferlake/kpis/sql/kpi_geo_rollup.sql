-- The books of each branch, each province and the bank. DuckDB divides decimals as doubles, so ratios
-- are rounded in whole numbers instead.
-- uses: book
WITH shares AS (
    SELECT province, branch_name,
           if(product_group = 'CASA', balance_npr, 0) AS casa_npr,
           if(product_group = 'TERM_DEPOSIT', balance_npr, 0) AS term_npr,
           if(product_group = 'LOAN', abs(balance_npr), 0) AS loan_npr
    FROM book
    WHERE NOT is_closed
), levels AS (
    SELECT 'BRANCH' AS geo_level, province, branch_name, sum(COLUMNS('_npr$')), count(*) AS active_accounts
    FROM shares GROUP BY province, branch_name
    UNION ALL SELECT 'PROVINCE', province, NULL, sum(COLUMNS('_npr$')), count(*) FROM shares GROUP BY province
    UNION ALL SELECT 'OVERALL', NULL, NULL, sum(COLUMNS('_npr$')), count(*) FROM shares
), in_cents AS (
    SELECT *,
           (100 * casa_npr)::HUGEINT AS casa,
           (100 * loan_npr)::HUGEINT AS loans,
           nullif((100 * (casa_npr + term_npr))::HUGEINT, 0) AS deposits
    FROM levels
)
SELECT geo_level, province, branch_name,
       COLUMNS('_npr$')::DECIMAL(32, 2),
       (casa_npr + term_npr)::DECIMAL(32, 2) AS total_deposits,
       active_accounts,
       ((20000 * casa + sign(casa) * abs(deposits)) // (2 * deposits) * 0.0001)::DECIMAL(28, 4) AS casa_ratio,
       ((20000 * loans + abs(deposits)) // (2 * deposits) * 0.0001)::DECIMAL(28, 4) AS loan_to_deposit_ratio
FROM in_cents
