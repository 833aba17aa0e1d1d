-- Each product's first record, if its scheme is supported.
-- uses: product_rows
SELECT * EXCLUDE (place, is_valid) FROM product_rows WHERE place = 1 AND is_valid AND product_id IS NOT NULL
