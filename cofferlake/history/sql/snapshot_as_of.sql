-- Each account's latest version that had begun by the second run.
-- uses: snapshot_scd2
SELECT * EXCLUDE (lchg_time, updated_at, scd_id)
FROM snapshot_scd2
WHERE valid_from <= TIMESTAMP '2025-07-01'
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY account_id)
