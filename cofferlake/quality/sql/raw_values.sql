-- One row for each value of each raw row, as text, with its table, its column and its row's key.
WITH cells AS (
    SELECT 'bank_customer' AS table_name, *
    FROM (SELECT cust_id AS record_id, COLUMNS(*)::TEXT FROM bank_customer)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
    UNION ALL SELECT 'bank_branch', *
    FROM (SELECT branch_id AS record_id, COLUMNS(*)::TEXT FROM bank_branch)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
    UNION ALL SELECT 'bank_product', *
    FROM (SELECT product_id AS record_id, COLUMNS(*)::TEXT FROM bank_product)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
    UNION ALL SELECT 'bank_account', *
    FROM (SELECT account_id AS record_id, COLUMNS(*)::TEXT FROM bank_account)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
    UNION ALL SELECT 'bank_card', *
    FROM (SELECT card_number AS record_id, COLUMNS(*)::TEXT FROM bank_card)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
    UNION ALL SELECT 'bank_transaction', *
    FROM (SELECT tran_id AS record_id, COLUMNS(*)::TEXT FROM bank_transaction)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
)
SELECT *,
       table_name || '.' || column_name AS qualified,
       qualified IN ('bank_customer.cust_id', 'bank_branch.branch_id', 'bank_product.product_id',
                     'bank_account.account_id', 'bank_card.card_number', 'bank_transaction.tran_id') AS is_key
FROM cells
