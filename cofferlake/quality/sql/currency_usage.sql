-- The accounts and transactions in each currency.
-- uses: stg_account, stg_hist_transactional
SELECT currency_code, ifnull(COLUMNS('_count$'), 0)
FROM (SELECT acct_crncy_code AS currency_code, count(*) AS account_count FROM stg_account GROUP BY ALL)
FULL JOIN (SELECT tran_crncy AS currency_code, count(*) AS txn_count FROM stg_hist_transactional GROUP BY ALL)
USING (currency_code)
