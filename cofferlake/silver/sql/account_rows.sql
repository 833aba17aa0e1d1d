-- Every raw account state, cleaned, with its place among the states of its account, newest first.
SELECT *,
       row_number() OVER (
           PARTITION BY account_id
           ORDER BY lchg_time DESC, cust_id, branch_id, product_id, schm_type, schm_code,
                    acct_crncy_code, account_balance, lien_amt, acct_cls_flg
       ) AS place,
       NOT (account_balance < 0 AND schm_type IS DISTINCT FROM 'LD') AS is_valid
FROM (
    SELECT nullif(COLUMNS(['account_id', 'cust_id', 'branch_id', 'product_id']), ''),
           schm_type, schm_code,
           ifnull(acct_crncy_code, 'NPR') AS acct_crncy_code,
           ifnull(COLUMNS(['account_balance', 'lien_amt']), 0),
           ifnull(acct_cls_flg, 'N') AS acct_cls_flg,
           lchg_time, landed_at
    FROM (
        SELECT upper(trim(COLUMNS('_id$|^schm_|^acct_'), ' ')), account_balance, lien_amt, lchg_time, landed_at
        FROM (SELECT * RENAME (customer_id AS cust_id) FROM bank_account)
    )
)
