-- Every month end of three years with the versions that were in force at it.
-- uses: history_backfill, dim_branch, dim_product, rates
WITH versions AS (
    SELECT valid_from, valid_to, product_group, round(rate * account_balance, 2) AS npr
    FROM history_backfill
    SEMI JOIN dim_branch USING (branch_id)
    JOIN dim_product USING (product_id)
    LEFT JOIN rates ON acct_crncy_code = currency_code
    WHERE acct_cls_flg <> 'Y'
), months AS (
    SELECT strftime(midnight - INTERVAL 1 DAY, '%Y-%m') AS report_month,
           count(valid_from) AS active_accounts,
           ifnull(sum(npr) FILTER (product_group = 'CASA'), 0)::DECIMAL(32, 2) AS casa_npr,
           ifnull(sum(npr) FILTER (product_group = 'TERM_DEPOSIT'), 0)::DECIMAL(32, 2) AS term_npr,
           ifnull(sum(abs(npr)) FILTER (product_group = 'LOAN'), 0)::DECIMAL(32, 2) AS loan_npr,
           (100 * casa_npr)::HUGEINT AS casa,
           nullif((100 * (casa_npr + term_npr))::HUGEINT, 0) AS deposits
    FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) AS month_ends(midnight)
    LEFT JOIN versions ON valid_from < midnight AND midnight <= ifnull(valid_to, 'infinity')
    GROUP BY midnight
)
SELECT * EXCLUDE (casa, deposits),
       ((20000 * casa + sign(casa) * abs(deposits)) // (2 * deposits) * 0.0001)::DECIMAL(28, 4) AS casa_ratio
FROM months
