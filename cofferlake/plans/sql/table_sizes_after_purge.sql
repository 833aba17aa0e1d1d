-- The sizes of all tables, built from the raw rows that a purge leaves.
-- uses: table_sizes
-- with: bank_account=remaining_accounts, bank_card=remaining_cards
-- with: bank_transaction=remaining_transactions, bank_customer=remaining_customers
FROM table_sizes
