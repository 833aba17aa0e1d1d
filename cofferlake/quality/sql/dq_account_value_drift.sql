-- The columns in which a merged account differs from a full load.
-- uses: incremental_merge, stg_account
SELECT account_id, column_name, stored_lchg_time, source_lchg_time
FROM (
    SELECT account_id, merged.lchg_time AS stored_lchg_time, fresh.lchg_time AS source_lchg_time,
           merged.cust_id IS DISTINCT FROM fresh.cust_id AS cust_id,
           merged.branch_id IS DISTINCT FROM fresh.branch_id AS branch_id,
           merged.product_id IS DISTINCT FROM fresh.product_id AS product_id,
           merged.schm_type IS DISTINCT FROM fresh.schm_type AS schm_type,
           merged.schm_code IS DISTINCT FROM fresh.schm_code AS schm_code,
           merged.acct_crncy_code IS DISTINCT FROM fresh.acct_crncy_code AS acct_crncy_code,
           merged.account_balance IS DISTINCT FROM fresh.account_balance AS account_balance,
           merged.lien_amt IS DISTINCT FROM fresh.lien_amt AS lien_amt,
           merged.acct_cls_flg IS DISTINCT FROM fresh.acct_cls_flg AS acct_cls_flg
    FROM incremental_merge AS merged JOIN stg_account AS fresh USING (account_id)
)
UNPIVOT (differs FOR column_name IN (COLUMNS(* EXCLUDE (account_id, stored_lchg_time, source_lchg_time))))
WHERE differs
