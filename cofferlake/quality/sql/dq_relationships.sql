-- The rows that name a parent which does not exist.
-- uses: stg_customer, stg_branch, stg_product, stg_account, stg_card, stg_hist_transactional
-- uses: fct_transactions, dim_account
SELECT *
FROM (
    SELECT 'stg_account', 'cust_id', account_id, cust_id FROM stg_account ANTI JOIN stg_customer USING (cust_id)
    UNION ALL
    SELECT 'stg_account', 'branch_id', account_id, branch_id FROM stg_account ANTI JOIN stg_branch USING (branch_id)
    UNION ALL
    SELECT 'stg_account', 'product_id', account_id, product_id FROM stg_account ANTI JOIN stg_product USING (product_id)
    UNION ALL
    SELECT 'stg_card', 'account_id', card_number, account_id FROM stg_card ANTI JOIN stg_account USING (account_id)
    UNION ALL
    SELECT 'stg_hist_transactional', 'account_id', tran_id, account_id
    FROM stg_hist_transactional ANTI JOIN stg_account USING (account_id)
    UNION ALL
    SELECT 'fct_transactions', 'account_id', tran_id, account_id
    FROM fct_transactions ANTI JOIN dim_account USING (account_id)
) AS orphans(model, column_name, record_id, missing_value)
WHERE missing_value IS NOT NULL
