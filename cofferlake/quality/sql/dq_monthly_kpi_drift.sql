-- The monthly figures of a full load less the latest ones of the incremental runs.
-- uses: monthly_flows, incremental_monthly_kpis
SELECT tran_month,
       ifnull(fresh.txn_count, 0) - ifnull(kept.txn_count, 0) AS count_change,
       (ifnull(fresh.txn_value, 0) - ifnull(kept.txn_value, 0))::DECIMAL(32, 2) AS value_change,
       (ifnull(fresh.net_cash_flow, 0) - ifnull(kept.net_cash_flow, 0))::DECIMAL(32, 2) AS net_flow_change
FROM monthly_flows AS fresh
FULL JOIN (FROM incremental_monthly_kpis QUALIFY run_no = max(run_no) OVER (PARTITION BY tran_month)) AS kept
USING (tran_month)
WHERE count_change <> 0 OR value_change <> 0 OR net_flow_change <> 0
