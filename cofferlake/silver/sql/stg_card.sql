-- Each card's record with the latest expiry, if nothing is wrong with it.
-- uses: card_rows
SELECT * EXCLUDE (place, fault), card_expiry_date < DATE '2026-01-01' AS is_expired
FROM card_rows
WHERE place = 1 AND fault IS NULL AND card_number IS NOT NULL
