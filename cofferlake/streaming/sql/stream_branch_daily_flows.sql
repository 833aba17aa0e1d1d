-- The streamed transactions of known branches, per day of creation.
-- uses: stream_transaction_append, dim_branch, rates
SELECT branch_id, created_date::DATE AS flow_date,
       count(*) AS txn_count,
       ifnull(sum(round(rate * tran_amount, 2)) FILTER (tran_direction = 'CREDIT'), 0)::DECIMAL(32, 2) AS inflow_npr,
       ifnull(sum(round(rate * tran_amount, 2)) FILTER (tran_direction = 'DEBIT'), 0)::DECIMAL(32, 2) AS outflow_npr
FROM stream_transaction_append SEMI JOIN dim_branch USING (branch_id) LEFT JOIN rates ON tran_crncy = currency_code
GROUP BY ALL
