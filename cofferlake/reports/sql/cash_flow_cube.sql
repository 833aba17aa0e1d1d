-- The transactions by every subset of month, province and category.
-- uses: fct_transactions, dim_branch, dim_product
SELECT grouping(tran_month, province, product_category)::INT AS rolled_up, tran_month, province, product_category,
       count(*) AS txn_count,
       count(DISTINCT cust_id) AS customer_count,
       sum(tran_amount_npr)::DECIMAL(32, 2) AS txn_value,
       sum(signed_amount_npr)::DECIMAL(32, 2) AS net_cash_flow
FROM (SELECT *, strftime(tran_date, '%Y-%m') AS tran_month FROM fct_transactions)
LEFT JOIN dim_branch USING (branch_id)
LEFT JOIN dim_product USING (product_id)
GROUP BY CUBE (tran_month, province, product_category)
HAVING txn_count > 0
