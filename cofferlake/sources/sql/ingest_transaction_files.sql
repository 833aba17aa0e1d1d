-- Each line's status and values. A date or time is readable if it prints back as it was written.
WITH split AS (
    SELECT line_id, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS quoted,
           list_transform(quoted, lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS f
    FROM transaction_lines
), typed AS (
    SELECT line_id, f[1] AS tran_id, f[2] AS account_id, f[3] AS branch_id,
           if(regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?'), TRY_CAST(f[4] AS DECIMAL(15, 2)), NULL) AS tran_amount,
           f[5] AS tran_crncy, TRY_CAST(f[6] AS DATE) AS tran_date, f[7] AS tran_particular, f[8] AS tran_remarks,
           TRY_CAST(f[9] AS TIMESTAMP) AS created_date, TRY_CAST(f[10] AS TIMESTAMP) AS modified_date,
           (f[4] IS NULL) = (tran_amount IS NULL)
               AND f[6] IS NOT DISTINCT FROM strftime(tran_date, '%Y-%m-%d')
               AND f[9] IS NOT DISTINCT FROM strftime(created_date, '%Y-%m-%d %H:%M:%S')
               AND f[10] IS NOT DISTINCT FROM strftime(modified_date, '%Y-%m-%d %H:%M:%S') AS is_readable
    FROM split
    WHERE len(quoted) = 10 AND array_to_string(quoted, ',') = line
)
SELECT line_id, 'OK' AS status, * EXCLUDE (line_id, is_readable) FROM typed WHERE is_readable
UNION ALL BY NAME SELECT line_id, 'BAD_VALUE' AS status FROM typed WHERE NOT is_readable
UNION ALL BY NAME SELECT line_id, 'BAD_SHAPE' AS status FROM split ANTI JOIN typed USING (line_id)
