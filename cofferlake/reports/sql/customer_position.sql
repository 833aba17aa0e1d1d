-- Each customer's open accounts, valid cards and transactions.
-- uses: dim_customer, fct_account_balance, dim_product, dim_card, fct_transactions
SELECT cust_id,
       ifnull(accounts, 0) AS open_accounts,
       ifnull(deposits, 0)::DECIMAL(32, 2) AS deposits_npr,
       ifnull(loans, 0)::DECIMAL(32, 2) AS loans_npr,
       ifnull(cards, 0) AS valid_cards,
       ifnull(transactions, 0) AS txn_count,
       ifnull(net, 0)::DECIMAL(32, 2) AS net_flow_npr,
       last_tran_date
FROM dim_customer
LEFT JOIN (
    SELECT cust_id, count(*) AS accounts,
           sum(balance_npr) FILTER (product_group <> 'LOAN') AS deposits,
           sum(abs(balance_npr)) FILTER (product_group = 'LOAN') AS loans
    FROM fct_account_balance LEFT JOIN dim_product USING (product_id)
    WHERE NOT is_closed
    GROUP BY ALL
) USING (cust_id)
LEFT JOIN (SELECT cust_id, count(*) AS cards FROM dim_card WHERE card_status = 'VALID' GROUP BY ALL) USING (cust_id)
LEFT JOIN (
    SELECT cust_id, count(*) AS transactions, sum(signed_amount_npr) AS net, max(tran_date) AS last_tran_date
    FROM fct_transactions
    GROUP BY ALL
) USING (cust_id)
