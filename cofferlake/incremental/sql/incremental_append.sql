-- All appended transactions.
-- uses: transaction_appends
SELECT * EXCLUDE (run_no, place, is_valid) FROM transaction_appends
