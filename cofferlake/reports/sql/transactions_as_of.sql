-- Each transaction with the version of its account that was in force when it was created.
-- uses: stg_hist_transactional, history_backfill
SELECT tran_id, posting.account_id, created_date,
       valid_from AS version_from, version.branch_id AS home_branch_id, product_id, acct_cls_flg = 'Y' AS was_closed
FROM stg_hist_transactional AS posting
ASOF LEFT JOIN history_backfill AS version ON posting.account_id = version.account_id AND created_date >= valid_from
