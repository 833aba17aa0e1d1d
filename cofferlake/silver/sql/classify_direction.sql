-- Raw rows per description, with its direction.
-- uses: transaction_rows
SELECT tran_particular, tran_direction, count(*) AS row_count FROM transaction_rows GROUP BY ALL
