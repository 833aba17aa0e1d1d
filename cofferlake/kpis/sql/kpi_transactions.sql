-- The three monthly KPIs.
-- uses: monthly_flows
SELECT unnest(['TXN_COUNT', 'TXN_VALUE', 'NET_CASH_FLOW']) AS kpi_code,
       'MONTH' AS grain,
       tran_month AS grain_value,
       unnest([txn_count, txn_value, net_cash_flow])::DECIMAL(28, 4) AS kpi_value
FROM monthly_flows
