-- A model is skipped if any model that it descends from fails a check.
-- uses: warehouse_build, dq_suite
WITH RECURSIVE lineage AS (
    SELECT model, unnest(parents) AS parent
    FROM (
        VALUES ('stg_account', ['stg_product']),
               ('stg_card', ['stg_account']),
               ('stg_hist_transactional', ['stg_account']),
               ('dim_customer', ['stg_customer']),
               ('dim_branch', ['stg_branch']),
               ('dim_product', ['stg_product']),
               ('dim_account', ['stg_account']),
               ('dim_card', ['stg_card']),
               ('fct_account_balance', ['stg_account', 'fx_rates']),
               ('fct_transactions', ['stg_account', 'fx_rates', 'stg_hist_transactional']),
               ('kpi_account', ['fct_account_balance', 'dim_branch', 'dim_product', 'dim_card']),
               ('kpi_transactions', ['fct_transactions']),
               ('kpi_summary', ['kpi_account', 'kpi_transactions'])
    ) AS declared(model, parents)
), blocked AS (
    SELECT model FROM lineage WHERE parent IN (SELECT model FROM dq_suite WHERE failures > 0)
    UNION
    SELECT lineage.model FROM lineage JOIN blocked ON parent = blocked.model
), built AS (
    SELECT model, row_count, count(*) FILTER (failures > 0) AS failed_checks
    FROM warehouse_build ANTI JOIN blocked USING (model) LEFT JOIN dq_suite USING (model)
    WHERE model NOT IN ('kpi_definitions', 'snap_account')
    GROUP BY ALL
)
SELECT model, if(failed_checks = 0, 'PASSED', 'FAILED') AS status, row_count, failed_checks FROM built
UNION ALL
SELECT model, 'SKIPPED', NULL, NULL FROM blocked
