-- Each transaction's newest version, if nothing is wrong with it.
-- uses: transaction_rows
SELECT * EXCLUDE (landed_at, place, fault, is_late)
FROM transaction_rows
WHERE place = 1 AND fault IS NULL AND tran_id IS NOT NULL
