-- The open versions.
-- uses: snapshot_scd2
SELECT * EXCLUDE (valid_to, updated_at, scd_id), count(*) OVER (PARTITION BY account_id) AS version_count
FROM snapshot_scd2
QUALIFY valid_to IS NULL
