-- Every month of each known branch's activity, with its transactions.
-- uses: fct_transactions, dim_branch
WITH served AS (
    SELECT *, date_trunc('month', tran_date) AS booked FROM fct_transactions SEMI JOIN dim_branch USING (branch_id)
), calendar AS (
    SELECT branch_id, unnest(generate_series(min(booked), max(booked), INTERVAL 1 MONTH)) AS booked
    FROM served
    GROUP BY branch_id
)
SELECT branch_id, strftime(booked, '%Y-%m') AS tran_month,
       count(tran_id) AS txn_count,
       ifnull(sum(tran_amount_npr), 0)::DECIMAL(32, 2) AS txn_value,
       ifnull(sum(signed_amount_npr), 0)::DECIMAL(32, 2) AS net_cash_flow,
       (txn_value - lag(txn_value) OVER (PARTITION BY branch_id ORDER BY booked))::DECIMAL(32, 2) AS value_change,
       (sum(net_cash_flow) OVER (PARTITION BY branch_id, year(booked) ORDER BY booked))::DECIMAL(32, 2) AS net_flow_ytd
FROM calendar LEFT JOIN served USING (branch_id, booked)
GROUP BY branch_id, booked
