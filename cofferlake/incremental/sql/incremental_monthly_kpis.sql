-- The months that each run added to, with their figures after it.
-- uses: transaction_appends, rates
WITH converted AS (
    SELECT run_no, strftime(tran_date, '%Y-%m') AS tran_month, round(rate * tran_amount, 2) AS amount,
           amount * MAP {'CREDIT': 1, 'DEBIT': -1, 'OTHER': 0}[tran_direction] AS signed
    FROM transaction_appends LEFT JOIN rates ON tran_crncy = currency_code
)
SELECT DISTINCT run_no, tran_month,
       count(*) OVER (PARTITION BY tran_month, run_no) AS added_count,
       count(*) OVER so_far AS txn_count,
       (sum(amount) OVER so_far)::DECIMAL(32, 2) AS txn_value,
       (sum(signed) OVER so_far)::DECIMAL(32, 2) AS net_cash_flow,
       min(run_no) OVER so_far < run_no AS is_restated
FROM converted
WINDOW so_far AS (PARTITION BY tran_month ORDER BY run_no)
