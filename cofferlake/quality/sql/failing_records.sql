-- The failing rows without their detail, for the checks that a full build of a keyed rate table can fail.
-- uses: dq_accepted_values, dq_relationships, dq_fx_rates_positive, dq_scheme_matches_product, dq_fx_coverage
-- uses: dq_converted_amounts_not_null, dq_deposits_reconcile, dq_casa_ratio_bounds, dq_all_kpis_present
SELECT 'accepted_values' AS check_name, model, column_name, bad_value AS record_id FROM dq_accepted_values
UNION ALL SELECT 'relationships', model, column_name, record_id FROM dq_relationships
UNION ALL SELECT 'fx_rates_positive', 'fx_rates', '*', currency_code FROM dq_fx_rates_positive
UNION ALL SELECT 'scheme_matches_product', 'stg_account', '*', account_id FROM dq_scheme_matches_product
UNION ALL SELECT 'fx_coverage', 'stg_hist_transactional', '*', currency_code FROM dq_fx_coverage
UNION ALL SELECT 'converted_amounts_not_null', 'fct_transactions', '*', record_id FROM dq_converted_amounts_not_null
UNION ALL SELECT 'deposits_reconcile', 'kpi_account', '*', 'ALL' FROM dq_deposits_reconcile WHERE NOT passed
UNION ALL SELECT 'casa_ratio_bounds', 'kpi_summary', '*', grain_value FROM dq_casa_ratio_bounds
UNION ALL SELECT 'all_kpis_present', 'kpi_summary', '*', kpi_code FROM dq_all_kpis_present WHERE NOT passed
