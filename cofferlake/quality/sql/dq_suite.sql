-- Every declared check with the number of its violations.
-- uses: stg_customer, stg_branch, stg_product, stg_account, stg_card, stg_hist_transactional
-- uses: dim_customer, dim_branch, dim_product, dim_account, dim_card, fct_account_balance, fct_transactions
-- uses: account_states, transaction_rows, dq_accepted_values, dq_relationships, dq_fx_rates_positive
-- uses: dq_scheme_matches_product, dq_fx_coverage, dq_converted_amounts_not_null, dq_deposits_reconcile
-- uses: dq_casa_ratio_bounds, dq_all_kpis_present
WITH keys(model, column_name, vals) AS (
    SELECT 'fx_rates', 'currency_code', list(currency_code) FROM fx_rates
    UNION ALL SELECT 'stg_customer', 'cust_id', list(cust_id) FROM stg_customer
    UNION ALL SELECT 'stg_branch', 'branch_id', list(branch_id) FROM stg_branch
    UNION ALL SELECT 'stg_product', 'product_id', list(product_id) FROM stg_product
    UNION ALL SELECT 'stg_account', 'account_id', list(account_id) FROM stg_account
    UNION ALL SELECT 'stg_card', 'card_number', list(card_number) FROM stg_card
    UNION ALL SELECT 'stg_hist_transactional', 'tran_id', list(tran_id) FROM stg_hist_transactional
    UNION ALL SELECT 'dim_customer', 'cust_id', list(cust_id) FROM dim_customer
    UNION ALL SELECT 'dim_branch', 'branch_id', list(branch_id) FROM dim_branch
    UNION ALL SELECT 'dim_product', 'product_id', list(product_id) FROM dim_product
    UNION ALL SELECT 'dim_account', 'account_id', list(account_id) FROM dim_account
    UNION ALL SELECT 'dim_card', 'card_number', list(card_number) FROM dim_card
    UNION ALL SELECT 'fct_account_balance', 'account_id', list(account_id) FROM fct_account_balance
    UNION ALL SELECT 'fct_transactions', 'tran_id', list(tran_id) FROM fct_transactions
), repeats AS (
    SELECT model FROM (SELECT model, unnest(vals) AS val FROM keys) GROUP BY model, val HAVING count(val) > 1
), results(check_name, model, column_name, failures) AS (
    SELECT 'unique', model, column_name, (SELECT count(*) FROM repeats WHERE repeats.model = keys.model) FROM keys
    UNION ALL SELECT 'not_null', model, column_name, ifnull(len(vals) - list_count(vals), 0) FROM keys
    UNION ALL SELECT 'not_null', 'fx_rates', 'rate_to_npr', count(*) FROM fx_rates WHERE rate_to_npr IS NULL
    UNION ALL SELECT 'accepted_values', model, column_name, count(bad_value)
    FROM (
        VALUES ('stg_product', 'schm_type'), ('stg_account', 'acct_cls_flg'), ('stg_card', 'card_type'),
               ('stg_hist_transactional', 'tran_direction')
    ) AS declared(model, column_name)
    NATURAL LEFT JOIN dq_accepted_values GROUP BY ALL
    UNION ALL SELECT 'relationships', model, column_name, count(record_id)
    FROM (
        VALUES ('stg_account', 'cust_id'), ('stg_account', 'branch_id'), ('stg_account', 'product_id'),
               ('stg_card', 'account_id'), ('stg_hist_transactional', 'account_id'), ('fct_transactions', 'account_id')
    ) AS declared(model, column_name)
    NATURAL LEFT JOIN dq_relationships GROUP BY ALL
    UNION ALL SELECT 'fx_rates_positive', 'fx_rates', '*', count(*) FROM dq_fx_rates_positive
    UNION ALL SELECT 'no_negative_non_loan', 'stg_account', '*', count(*)
    FROM stg_account WHERE account_balance < 0 AND schm_type IS DISTINCT FROM 'LD'
    UNION ALL SELECT 'accounts_reconcile', 'stg_account', '*', count(*)
    FROM account_states ANTI JOIN stg_account USING (account_id) WHERE place = 1 AND is_valid
    UNION ALL SELECT 'scheme_matches_product', 'stg_account', '*', count(*) FROM dq_scheme_matches_product
    UNION ALL SELECT 'transactions_reconcile', 'stg_hist_transactional', '*', count(tran_id)
    FROM transaction_rows ANTI JOIN stg_hist_transactional USING (tran_id) WHERE place = 1 AND fault IS NULL
    UNION ALL SELECT 'fx_coverage', 'stg_hist_transactional', '*', count(*) FROM dq_fx_coverage
    UNION ALL SELECT 'converted_amounts_not_null', 'fct_transactions', '*', count(*) FROM dq_converted_amounts_not_null
    UNION ALL SELECT 'deposits_reconcile', 'kpi_account', '*', count(*) FROM dq_deposits_reconcile WHERE NOT passed
    UNION ALL SELECT 'casa_ratio_bounds', 'kpi_summary', '*', count(*) FROM dq_casa_ratio_bounds
    UNION ALL SELECT 'all_kpis_present', 'kpi_summary', '*', count(*) FROM dq_all_kpis_present WHERE NOT passed
)
SELECT *, if(failures = 0, 'PASS', 'FAIL') AS status FROM results
