-- The accounts that were closed before the cut-off of a purge.
-- uses: stg_account
SELECT account_id, cust_id FROM stg_account WHERE is_closed AND lchg_time < TIMESTAMP '2025-01-01'
