-- The four account KPIs that are not given by place, each a fraction rounded in whole numbers.
-- uses: book, stg_account, stg_card
WITH fractions(kpi_code, grain, grain_value, part, whole) AS (
    SELECT 'AVG_DEPOSIT_BALANCE', 'PRODUCT_CATEGORY', product_category, sum(balance_npr), count(balance_npr)
    FROM book WHERE product_group <> 'LOAN' AND NOT is_closed GROUP BY ALL HAVING count(balance_npr) > 0
    UNION ALL
    SELECT 'ACCOUNT_CLOSURE_RATE', 'PRODUCT_CATEGORY', product_category, count(*) FILTER (is_closed), count(*)
    FROM book GROUP BY ALL
    UNION ALL
    SELECT 'ACCOUNTS_PER_CUSTOMER', 'OVERALL', 'ALL', count(account_id), count(DISTINCT cust_id)
    FROM book WHERE NOT is_closed
    UNION ALL
    SELECT 'CARD_PENETRATION', 'OVERALL', 'ALL',
           count(*) FILTER (account_id IN (SELECT account_id FROM stg_card)), count(*)
    FROM stg_account WHERE NOT is_closed
)
SELECT kpi_code, grain, grain_value,
       (((20000 * part)::HUGEINT + sign(part) * whole) // nullif(2 * whole, 0) * 0.0001)::DECIMAL(28, 4) AS kpi_value
FROM fractions
