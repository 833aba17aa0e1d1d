-- The raw transactions that the third run selects.
-- uses: transaction_appends
SELECT *
FROM bank_transaction
WHERE created_date + INTERVAL 72 HOUR
      >= ifnull((SELECT max(created_date) FROM transaction_appends WHERE run_no < 3), '1900-01-01')
