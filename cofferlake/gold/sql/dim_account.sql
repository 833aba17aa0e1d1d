-- The descriptive columns of accounts, and their status.
-- uses: stg_account
SELECT account_id, cust_id, branch_id, product_id, schm_type, schm_code, acct_crncy_code, acct_cls_flg,
       if(is_closed, 'CLOSED', 'ACTIVE') AS account_status
FROM stg_account
