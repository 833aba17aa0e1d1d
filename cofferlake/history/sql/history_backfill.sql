-- A version for each valid state whose tracked columns differ from those of the state before it.
-- uses: account_states
WITH states AS (
    SELECT *, (account_balance, acct_cls_flg, branch_id, product_id) AS tracked
    FROM account_states
    WHERE is_valid AND lchg_time IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY account_id, lchg_time)
)
SELECT account_id, cust_id, branch_id, product_id,
       schm_type, account_balance, lien_amt, acct_cls_flg, acct_crncy_code,
       lchg_time AS valid_from,
       lead(lchg_time) OVER (PARTITION BY account_id ORDER BY lchg_time) AS valid_to
FROM (FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY account_id ORDER BY lchg_time))
