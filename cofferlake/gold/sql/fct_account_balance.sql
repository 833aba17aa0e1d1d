-- Accounts with their balance in NPR.
-- uses: stg_account, rates
SELECT account_id, cust_id, branch_id, product_id, schm_type, acct_crncy_code, account_balance, lien_amt,
       round(rate * account_balance, 2)::DECIMAL(22, 2) AS balance_npr,
       is_closed, lchg_time
FROM stg_account LEFT JOIN rates ON acct_crncy_code = currency_code
