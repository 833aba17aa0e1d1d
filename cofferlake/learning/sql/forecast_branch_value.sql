-- Each branch's least-squares line, three months on.
-- uses: branch_monthly_flows
SELECT branch_id, unnest([1, 2, 3]) AS months_ahead,
       strftime((last_month || '-01')::DATE + to_months(months_ahead), '%Y-%m') AS forecast_month,
       months_used,
       intercept + slope * (months_used + months_ahead) AS forecast_npr
FROM (
    SELECT branch_id, count(*)::INT AS months_used, max(tran_month) AS last_month,
           regr_intercept(txn_value, place) AS intercept, regr_slope(txn_value, place) AS slope
    FROM (SELECT *, rank() OVER (PARTITION BY branch_id ORDER BY tran_month) AS place FROM branch_monthly_flows)
    GROUP BY branch_id
    HAVING months_used >= 6
)
