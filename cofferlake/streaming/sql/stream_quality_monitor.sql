-- The raw transaction rows of each day of arrival, by fault.
-- uses: transaction_rows, rates
SELECT landed_at::DATE AS landed_date,
       count(*) AS row_count,
       count(*) FILTER (tran_id IS NULL) AS no_id,
       count(*) FILTER (tran_date IS NULL OR tran_amount < 0) AS bad_value,
       count(*) FILTER (fault = 'UNKNOWN_ACCOUNT') AS unknown_account,
       count(*) FILTER (rate IS NULL) AS no_rate,
       count(*) FILTER (tran_direction = 'OTHER') AS unclassified,
       count(*) FILTER (is_late) AS late_rows
FROM transaction_rows LEFT JOIN rates ON tran_crncy = currency_code
GROUP BY ALL
