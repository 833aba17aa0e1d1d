-- The open accounts without a transaction in the 365 days to the reporting date.
-- uses: fct_account_balance, stg_hist_transactional
SELECT account_id, cust_id, account.branch_id, balance_npr,
       max(tran_date) FILTER (tran_date <= DATE '2026-01-01') AS last_tran_date,
       (DATE '2026-01-01' - last_tran_date)::INT AS idle_days
FROM fct_account_balance AS account LEFT JOIN stg_hist_transactional USING (account_id)
WHERE NOT is_closed
GROUP BY account_id, cust_id, account.branch_id, balance_npr
HAVING (idle_days <= 365) IS NOT TRUE
