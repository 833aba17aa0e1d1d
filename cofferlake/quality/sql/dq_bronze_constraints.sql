-- The raw values that break a declaration, counted per record.
-- uses: raw_values
WITH lengths AS (
    SELECT longest, unnest(names) AS column_name
    FROM (
        VALUES (1, ['acct_cls_flg']),
               (5, ['schm_type', 'acct_crncy_code', 'tran_crncy']),
               (10, ['cust_id', 'customer_id', 'branch_id', 'product_id', 'account_id', 'postal_code',
                     'schm_code', 'card_type']),
               (15, ['tran_id']),
               (20, ['phone_number']),
               (25, ['card_number']),
               (50, ['country', 'education', 'nationality', 'province', 'cluster_name', 'city_name']),
               (80, ['occupation']),
               (100, ['name', 'email', 'father_name', 'mother_name', 'branch_name', 'product_desc',
                      'tran_particular']),
               (200, ['tran_remarks'])
    ) AS declared(longest, names)
), broken AS (
    SELECT table_name, column_name, 'NOT_NULL' AS rule_name, record_id
    FROM raw_values
    WHERE cell IS NULL AND (is_key OR column_name IN (
        'name', 'customer_id', 'branch_id', 'account_id', 'lchg_time', 'tran_amount', 'tran_date',
        'created_date', 'modified_date'
    ))
    UNION ALL
    SELECT table_name, column_name, 'UNIQUE', record_id
    FROM raw_values
    WHERE is_key OR column_name = 'email'
    QUALIFY count(cell) OVER (PARTITION BY qualified, cell) > 1
    UNION ALL
    SELECT table_name, column_name, 'LENGTH', record_id
    FROM raw_values JOIN lengths USING (column_name)
    WHERE length(cell) > longest
    UNION ALL
    SELECT table_name, column_name, 'REFERENCE', record_id
    FROM raw_values
    ANTI JOIN (SELECT replace(column_name, 'cust_id', 'customer_id') AS column_name, cell FROM raw_values WHERE is_key)
         USING (column_name, cell)
    WHERE suffix(column_name, '_id') AND NOT is_key AND cell IS NOT NULL
    UNION ALL
    SELECT table_name, column_name, 'CHECK', record_id
    FROM raw_values
    WHERE CASE column_name
        WHEN 'lien_amt' THEN prefix(cell, '-')
        WHEN 'tran_amount' THEN prefix(cell, '-')
        WHEN 'acct_cls_flg' THEN cell NOT IN ('Y', 'N')
        WHEN 'card_type' THEN cell NOT IN ('DEBIT', 'CREDIT')
        WHEN 'acct_crncy_code' THEN cell NOT IN ('NPR', 'USD', 'AUD', 'EUR', 'GBP', 'INR', 'SGD', 'AED', 'JPY', 'CAD')
    END
    UNION ALL
    SELECT 'bank_account', 'account_balance', 'CHECK', account_id
    FROM bank_account
    WHERE account_balance < 0 AND schm_type <> 'LD'
)
SELECT *, count(*) AS row_count FROM broken GROUP BY ALL
