-- Transactions with their account's customer and product, and their amounts in NPR.
-- uses: stg_hist_transactional, stg_account, rates
SELECT tran_id, account_id, cust_id, branch_id, product_id, tran_date, tran_amount, tran_crncy,
       round(rate * tran_amount, 2)::DECIMAL(22, 2) AS tran_amount_npr,
       tran_particular, tran_direction,
       (tran_amount_npr * MAP {'CREDIT': 1, 'DEBIT': -1, 'OTHER': 0}[tran_direction])::DECIMAL(22, 2)
           AS signed_amount_npr,
       created_date, modified_date
FROM stg_hist_transactional
JOIN (SELECT account_id, cust_id, product_id FROM stg_account) USING (account_id)
LEFT JOIN rates ON tran_crncy = currency_code
