-- The transactions that are not in their account's currency.
-- uses: stg_hist_transactional, stg_account
SELECT tran_id, account_id, tran_amount, tran_crncy, acct_crncy_code
FROM stg_hist_transactional JOIN stg_account USING (account_id)
WHERE tran_crncy <> acct_crncy_code
