-- Every raw transaction version, cleaned, with its place among the versions of its id, newest first,
-- what is wrong with it, and whether it landed late.
-- uses: stg_account, directions
SELECT version.* EXCLUDE landed_at,
       ifnull(direction, 'OTHER') AS tran_direction,
       created_date < modified_date AS is_modified,
       landed_at,
       row_number() OVER (
           PARTITION BY tran_id
           ORDER BY modified_date DESC, created_date DESC, version.account_id, version.branch_id,
                    tran_amount, tran_crncy, tran_date, version.tran_particular, tran_remarks
       ) AS place,
       CASE WHEN account.account_id IS NULL THEN 'UNKNOWN_ACCOUNT'
            WHEN tran_date IS NULL THEN 'NO_DATE'
            WHEN tran_amount < 0 THEN 'NEGATIVE_AMOUNT' END AS fault,
       (landed_at <= created_date + INTERVAL 72 HOUR) IS NOT TRUE AS is_late
FROM (
    SELECT nullif(upper(trim(COLUMNS('_id$'), ' ')), ''),
           ifnull(tran_amount, 0) AS tran_amount,
           ifnull(upper(trim(tran_crncy, ' ')), 'NPR') AS tran_crncy,
           tran_date,
           trim(COLUMNS(['tran_particular', 'tran_remarks']), ' '),
           created_date, modified_date, landed_at
    FROM bank_transaction
) AS version
LEFT JOIN directions USING (tran_particular)
LEFT JOIN stg_account AS account USING (account_id)
