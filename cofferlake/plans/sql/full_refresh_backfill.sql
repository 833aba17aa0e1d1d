-- The rows that are in only one of the incrementally and the fully loaded table, per key.
-- uses: incremental_merge, incremental_append, stg_account, stg_hist_transactional
WITH unmatched(model, record_id, side) AS (
    SELECT 'stg_account', account_id, 'ADDED' FROM (FROM stg_account EXCEPT FROM incremental_merge)
    UNION ALL
    SELECT 'stg_account', account_id, 'REMOVED' FROM (FROM incremental_merge EXCEPT FROM stg_account)
    UNION ALL
    SELECT 'stg_hist_transactional', tran_id, 'ADDED'
    FROM (FROM stg_hist_transactional EXCEPT FROM incremental_append)
    UNION ALL
    SELECT 'stg_hist_transactional', tran_id, 'REMOVED'
    FROM (FROM incremental_append EXCEPT FROM stg_hist_transactional)
)
SELECT model, record_id, if(count(*) = 2, 'CHANGED', min(side)) AS change_kind FROM unmatched GROUP BY model, record_id
