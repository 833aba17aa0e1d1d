-- All KPIs, with the incrementally loaded tables in place of the fully loaded ones.
-- uses: kpi_account, kpi_transactions
-- with: stg_account=incremental_merge, stg_hist_transactional=incremental_append
SELECT * FROM kpi_account UNION ALL SELECT * FROM kpi_transactions
