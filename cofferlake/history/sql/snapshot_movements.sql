-- Each version against the one that it closed, counted per snapshot.
-- uses: snapshot_scd2
SELECT later.valid_from AS snapshot_time,
       count(*) - count(earlier.scd_id) AS new_accounts,
       count(*) FILTER (earlier.acct_cls_flg <> 'Y' AND later.acct_cls_flg = 'Y') AS closed,
       count(*) FILTER (earlier.acct_cls_flg = 'Y' AND later.acct_cls_flg <> 'Y') AS reopened,
       count(earlier.scd_id) FILTER (earlier.branch_id IS DISTINCT FROM later.branch_id) AS moved_branch,
       count(earlier.scd_id) FILTER (earlier.product_id IS DISTINCT FROM later.product_id) AS changed_product,
       count(*) FILTER (earlier.account_balance <> later.account_balance) AS changed_balance
FROM snapshot_scd2 AS later
LEFT JOIN snapshot_scd2 AS earlier ON earlier.account_id = later.account_id AND earlier.valid_to = later.valid_from
GROUP BY ALL
