-- The count, value and net flow of each month's transactions.
-- uses: fct_transactions
SELECT strftime(tran_date, '%Y-%m') AS tran_month,
       count(*) AS txn_count,
       sum(tran_amount_npr)::DECIMAL(32, 2) AS txn_value,
       sum(signed_amount_npr)::DECIMAL(32, 2) AS net_cash_flow
FROM fct_transactions
GROUP BY ALL
