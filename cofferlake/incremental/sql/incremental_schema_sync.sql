-- The merged accounts in the third run's columns. Only the rows that it wrote have a lien.
-- uses: account_merges
SELECT account_id, branch_id, account_balance::DECIMAL(18, 2) AS account_balance, lchg_time,
       if(run_no = 3, lien_amt, NULL) AS lien_amt
FROM account_merges
QUALIFY run_no = max(run_no) OVER (PARTITION BY account_id)
