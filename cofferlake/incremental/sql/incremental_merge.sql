-- Each account as it was last written.
-- uses: account_merges
SELECT * EXCLUDE (run_no, landed_at, place, is_valid)
FROM account_merges
QUALIFY run_no = max(run_no) OVER (PARTITION BY account_id)
