-- The open accounts of known products, per currency.
-- uses: fct_account_balance, dim_product
SELECT acct_crncy_code,
       count(*) AS open_accounts,
       sum(if(product_group = 'LOAN', 0, account_balance))::DECIMAL(32, 2) AS deposits,
       sum(if(product_group = 'LOAN', abs(account_balance), 0))::DECIMAL(32, 2) AS loans,
       sum(if(product_group = 'LOAN', abs(balance_npr), -balance_npr))::DECIMAL(32, 2) AS net_position_npr
FROM fct_account_balance JOIN dim_product USING (product_id)
WHERE NOT is_closed
GROUP BY ALL
