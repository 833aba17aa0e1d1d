-- The rows of each raw table.
SELECT 'bank_customer' AS table_name, count(*) AS row_count FROM bank_customer
UNION ALL SELECT 'bank_branch', count(*) FROM bank_branch
UNION ALL SELECT 'bank_product', count(*) FROM bank_product
UNION ALL SELECT 'bank_account', count(*) FROM bank_account
UNION ALL SELECT 'bank_card', count(*) FROM bank_card
UNION ALL SELECT 'bank_transaction', count(*) FROM bank_transaction
