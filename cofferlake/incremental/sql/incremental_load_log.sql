-- Each load's mark and counts.
-- uses: account_merges, transaction_appends, runs
WITH written AS (
    SELECT 'stg_account' AS model, run_no AS written_in, lchg_time AS dated,
           run_no = min(run_no) OVER (PARTITION BY account_id) AS is_new
    FROM account_merges
    UNION ALL SELECT 'stg_hist_transactional', run_no, created_date, true FROM transaction_appends
), delivered AS (
    -- A row is selected if the mark is no later than its reach.
    SELECT 'stg_account' AS model, landed_at, lchg_time - INTERVAL 1 MICROSECOND AS reach FROM bank_account
    UNION ALL SELECT 'stg_hist_transactional', landed_at, created_date + INTERVAL 72 HOUR FROM bank_transaction
), loads AS (
    SELECT model, run_no, cutoff,
           if(run_no = 1, NULL, ifnull(max(dated) FILTER (written_in < run_no), '1900-01-01')) AS mark,
           count(*) FILTER (written_in = run_no AND is_new) AS rows_inserted,
           count(*) FILTER (written_in = run_no AND NOT is_new) AS rows_updated,
           count(*) FILTER (written_in <= run_no AND is_new) AS rows_after
    FROM (SELECT *, unnest(['stg_account', 'stg_hist_transactional']) AS model FROM runs)
    LEFT JOIN written USING (model)
    GROUP BY model, run_no, cutoff
)
SELECT model, run_no, mark,
       count(*) FILTER (landed_at < cutoff) AS rows_seen,
       count(*) FILTER (landed_at < cutoff AND (mark IS NULL OR mark <= reach)) AS rows_selected,
       rows_inserted, rows_updated, rows_after
FROM loads LEFT JOIN delivered USING (model)
GROUP BY ALL
