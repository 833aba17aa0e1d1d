-- Every row of every model, as text.
-- uses: stg_customer, stg_branch, stg_product, stg_account, stg_card, stg_hist_transactional
-- uses: dim_customer, dim_branch, dim_product, dim_account, dim_card, fct_account_balance, fct_transactions
-- uses: kpi_account, kpi_transactions, kpi_names, named_kpis, snapshot_scd2
SELECT 'fx_rates' AS model, entry::VARCHAR AS content FROM fx_rates AS entry
UNION ALL SELECT 'stg_customer', entry::VARCHAR FROM stg_customer AS entry
UNION ALL SELECT 'stg_branch', entry::VARCHAR FROM stg_branch AS entry
UNION ALL SELECT 'stg_product', entry::VARCHAR FROM stg_product AS entry
UNION ALL SELECT 'stg_account', entry::VARCHAR FROM stg_account AS entry
UNION ALL SELECT 'stg_card', entry::VARCHAR FROM stg_card AS entry
UNION ALL SELECT 'stg_hist_transactional', entry::VARCHAR FROM stg_hist_transactional AS entry
UNION ALL SELECT 'dim_customer', entry::VARCHAR FROM dim_customer AS entry
UNION ALL SELECT 'dim_branch', entry::VARCHAR FROM dim_branch AS entry
UNION ALL SELECT 'dim_product', entry::VARCHAR FROM dim_product AS entry
UNION ALL SELECT 'dim_account', entry::VARCHAR FROM dim_account AS entry
UNION ALL SELECT 'dim_card', entry::VARCHAR FROM dim_card AS entry
UNION ALL SELECT 'fct_account_balance', entry::VARCHAR FROM fct_account_balance AS entry
UNION ALL SELECT 'fct_transactions', entry::VARCHAR FROM fct_transactions AS entry
UNION ALL SELECT 'kpi_account', entry::VARCHAR FROM kpi_account AS entry
UNION ALL SELECT 'kpi_transactions', entry::VARCHAR FROM kpi_transactions AS entry
UNION ALL SELECT 'kpi_definitions', entry::VARCHAR FROM kpi_names AS entry
UNION ALL SELECT 'kpi_summary', entry::VARCHAR FROM named_kpis AS entry
UNION ALL SELECT 'snap_account', entry::VARCHAR FROM snapshot_scd2 AS entry
