-- Credits less debits per month.
-- uses: kpi_transactions
SELECT * FROM kpi_transactions WHERE kpi_code = 'NET_CASH_FLOW'
