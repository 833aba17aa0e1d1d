-- Every raw row of the six tables, with its model, key, place and the reason to reject it.
-- uses: customer_rows, branch_rows, product_rows, account_rows, card_rows, transaction_rows
SELECT 'stg_customer' AS model, cust_id AS record_id, place, if(name IS NULL, 'NO_NAME', NULL) AS reason
FROM customer_rows
UNION ALL SELECT 'stg_branch', branch_id, place, NULL FROM branch_rows
UNION ALL SELECT 'stg_product', product_id, place, if(is_valid, NULL, 'BAD_TYPE') FROM product_rows
UNION ALL SELECT 'stg_account', account_id, place, if(is_valid, NULL, 'NEGATIVE_BALANCE') FROM account_rows
UNION ALL SELECT 'stg_card', card_number, place, fault FROM card_rows
UNION ALL SELECT 'stg_hist_transactional', tran_id, place, fault FROM transaction_rows
