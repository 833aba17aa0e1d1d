-- The value of each month's transactions.
-- uses: kpi_transactions
SELECT * FROM kpi_transactions WHERE kpi_code = 'TXN_VALUE'
