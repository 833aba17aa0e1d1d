-- Each id's first timely, valid delivery.
-- uses: transaction_rows
SELECT DISTINCT ON (tran_id) * EXCLUDE (place, fault, is_late)
FROM transaction_rows
WHERE tran_id IS NOT NULL AND fault IS NULL AND NOT is_late
ORDER BY landed_at, place
