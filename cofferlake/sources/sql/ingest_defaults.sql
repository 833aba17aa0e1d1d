-- Each line's status and values. The defaults are put at the end of every line, where they count
-- only for names that the header does not have already.
WITH split AS (
    SELECT line_id,
           string_split(header || ',account_balance,lien_amt,acct_cls_flg,acct_crncy_code,lchg_time', ',') AS names,
           list_transform(string_split(line || ',0,0,N,NPR,2026-02-01 00:00:00', ','), lambda f: nullif(f, '')) AS f
    FROM account_lines
), texts AS (
    SELECT line_id,
           f[list_position(names, 'account_id')] AS account_id,
           f[list_position(names, 'customer_id')] AS customer_id,
           f[list_position(names, 'branch_id')] AS branch_id,
           f[list_position(names, 'account_balance')] AS account_balance,
           f[list_position(names, 'lien_amt')] AS lien_amt,
           f[list_position(names, 'acct_cls_flg')] AS acct_cls_flg,
           f[list_position(names, 'product_id')] AS product_id,
           f[list_position(names, 'schm_type')] AS schm_type,
           f[list_position(names, 'schm_code')] AS schm_code,
           f[list_position(names, 'acct_crncy_code')] AS acct_crncy_code,
           f[list_position(names, 'lchg_time')] AS lchg_time,
           list_bool_and(list_transform([account_balance, lien_amt], lambda amount: amount IS NULL OR (
               regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(amount AS DECIMAL(15, 2)) IS NOT NULL
           ))) AND lchg_time IS NOT DISTINCT FROM strftime(TRY_CAST(lchg_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
               AS is_readable
    FROM split
    WHERE len(names) = len(f)
)
SELECT line_id, 'OK' AS status,
       * EXCLUDE (line_id, is_readable) REPLACE (
           TRY_CAST(account_balance AS DECIMAL(15, 2)) AS account_balance,
           TRY_CAST(lien_amt AS DECIMAL(15, 2)) AS lien_amt,
           TRY_CAST(lchg_time AS TIMESTAMP) AS lchg_time
       )
FROM texts WHERE is_readable
UNION ALL BY NAME SELECT line_id, 'BAD_VALUE' AS status FROM texts WHERE NOT is_readable
UNION ALL BY NAME SELECT line_id, 'BAD_SHAPE' AS status FROM split WHERE len(names) <> len(f)
