-- The accounts and transactions whose currency has no rate.
-- uses: stg_account, stg_hist_transactional
SELECT 'fct_account_balance' AS model_name, account_id AS record_id
FROM stg_account ANTI JOIN fx_rates ON acct_crncy_code = currency_code
UNION ALL
SELECT 'fct_transactions', tran_id FROM stg_hist_transactional ANTI JOIN fx_rates ON tran_crncy = currency_code
