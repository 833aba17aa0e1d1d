-- Every model's rows and control total.
-- uses: stg_customer, stg_branch, stg_product, stg_account, stg_card, stg_hist_transactional
-- uses: dim_customer, dim_branch, dim_product, dim_account, dim_card, fct_account_balance, fct_transactions
-- uses: kpi_account, kpi_transactions, kpi_names, named_kpis
SELECT layer, model, row_count, control_total::DECIMAL(32, 2) AS control_total
FROM (
    SELECT 'silver', 'fx_rates', count(*), NULL FROM fx_rates
    UNION ALL SELECT 'silver', 'stg_customer', count(*), NULL FROM stg_customer
    UNION ALL SELECT 'silver', 'stg_branch', count(*), NULL FROM stg_branch
    UNION ALL SELECT 'silver', 'stg_product', count(*), NULL FROM stg_product
    UNION ALL SELECT 'silver', 'stg_account', count(*), sum(account_balance) FROM stg_account
    UNION ALL SELECT 'silver', 'stg_card', count(*), NULL FROM stg_card
    UNION ALL SELECT 'silver', 'stg_hist_transactional', count(*), sum(tran_amount) FROM stg_hist_transactional
    UNION ALL SELECT 'gold', 'dim_customer', count(*), NULL FROM dim_customer
    UNION ALL SELECT 'gold', 'dim_branch', count(*), NULL FROM dim_branch
    UNION ALL SELECT 'gold', 'dim_product', count(*), NULL FROM dim_product
    UNION ALL SELECT 'gold', 'dim_account', count(*), NULL FROM dim_account
    UNION ALL SELECT 'gold', 'dim_card', count(*), NULL FROM dim_card
    UNION ALL SELECT 'gold', 'fct_account_balance', count(*), sum(balance_npr) FROM fct_account_balance
    UNION ALL SELECT 'gold', 'fct_transactions', count(*), sum(signed_amount_npr) FROM fct_transactions
    UNION ALL SELECT 'gold', 'kpi_account', count(*), NULL FROM kpi_account
    UNION ALL SELECT 'gold', 'kpi_transactions', count(*), NULL FROM kpi_transactions
    UNION ALL SELECT 'gold', 'kpi_definitions', count(*), NULL FROM kpi_names
    UNION ALL SELECT 'gold', 'kpi_summary', count(*), NULL FROM named_kpis
    UNION ALL SELECT 'snapshots', 'snap_account', count(*), sum(account_balance) FROM stg_account
) AS built(layer, model, row_count, control_total)
