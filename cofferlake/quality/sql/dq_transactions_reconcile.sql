-- The sound, newest transaction versions of merged accounts whose id was never appended.
-- uses: transaction_rows, account_merges, transaction_appends
SELECT tran_id AS missing_tran_id, account_id, created_date
FROM transaction_rows SEMI JOIN account_merges USING (account_id) ANTI JOIN transaction_appends USING (tran_id)
WHERE place = 1 AND tran_amount >= 0 AND COLUMNS(['tran_id', 'tran_date']) IS NOT NULL
