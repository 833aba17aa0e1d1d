-- The winning records that are rejected.
-- uses: judged_rows
SELECT model, record_id, reason FROM judged_rows WHERE place = 1 AND record_id IS NOT NULL AND reason IS NOT NULL
