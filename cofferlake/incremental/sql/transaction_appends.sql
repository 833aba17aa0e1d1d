-- The transactions that each run appends: of those it selects, each new id's best placed, if that is valid.
-- uses: transaction_rows, account_merges, runs
WITH seen AS (
    SELECT run_no, transaction_rows.* EXCLUDE (landed_at, fault, is_late),
           tran_date IS NOT NULL AND tran_amount >= 0 AND known_since <= run_no AS is_valid
    FROM runs
    JOIN transaction_rows ON landed_at < cutoff AND tran_id IS NOT NULL
    LEFT JOIN (SELECT account_id, min(run_no) AS known_since FROM account_merges GROUP BY ALL) USING (account_id)
), one AS (
    FROM seen WHERE run_no = 1
    QUALIFY place = min(place) OVER (PARTITION BY tran_id) AND is_valid
), two AS (
    FROM one UNION ALL
    FROM seen ANTI JOIN one USING (tran_id)
    WHERE run_no = 2 AND created_date + INTERVAL 72 HOUR >= ifnull((SELECT max(created_date) FROM one), '1900-01-01')
    QUALIFY place = min(place) OVER (PARTITION BY tran_id) AND is_valid
)
FROM two UNION ALL
FROM seen ANTI JOIN two USING (tran_id)
WHERE run_no = 3 AND created_date + INTERVAL 72 HOUR >= ifnull((SELECT max(created_date) FROM two), '1900-01-01')
QUALIFY place = min(place) OVER (PARTITION BY tran_id) AND is_valid
