-- The balances of known branches and products, with what KPIs group them by.
-- uses: fct_account_balance, dim_branch, dim_product
SELECT fct_account_balance.*, province, branch_name, product_category, product_group
FROM fct_account_balance JOIN dim_branch USING (branch_id) JOIN dim_product USING (product_id)
