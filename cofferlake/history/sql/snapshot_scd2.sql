-- A version for each merged state whose tracked columns differ from the one merged before it.
-- uses: account_merges, runs
SELECT account_id, cust_id, branch_id, product_id,
       schm_type, account_balance, lien_amt, acct_cls_flg, acct_crncy_code, lchg_time,
       run_time AS valid_from,
       lead(run_time) OVER (PARTITION BY account_id ORDER BY run_no) AS valid_to,
       run_time AS updated_at,
       account_id || '@' || run_time AS scd_id
FROM (
    SELECT *, (account_balance, acct_cls_flg, branch_id, product_id) AS tracked
    FROM account_merges JOIN runs USING (run_no)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY account_id ORDER BY run_no)
)
