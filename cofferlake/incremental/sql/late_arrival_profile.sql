-- Transactions by the days that their first delivery took.
-- uses: transaction_rows
SELECT greatest(0, ceil(epoch(landed_at - created_date) / 86400))::INT AS days_late,
       count(*) AS txn_count,
       sum(txn_count) OVER (ORDER BY days_late) / sum(txn_count) OVER () AS covered_share
FROM (
    SELECT DISTINCT ON (tran_id) landed_at, created_date
    FROM transaction_rows
    WHERE tran_id IS NOT NULL AND created_date IS NOT NULL
    ORDER BY landed_at, created_date
)
GROUP BY days_late
