-- Transactions per month.
-- uses: kpi_transactions
SELECT * FROM kpi_transactions WHERE kpi_code = 'TXN_COUNT'
