-- A search outwards from the accounts under lien, one transfer at a time.
-- uses: stg_hist_transactional, stg_account
WITH RECURSIVE transfers AS (
    SELECT account_id, upper(regexp_extract(tran_remarks, '^to ([^ ]*)', 1)) AS payee
    FROM stg_hist_transactional
    WHERE tran_particular IN ('Fund Transfer - Outward', 'Mobile Banking Transfer')
      AND payee IN (SELECT account_id FROM stg_account)
), reached(account_id, hops, source_account_id) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id FROM stg_account WHERE lien_amt > 0
    UNION ALL
    SELECT payee, min(hops) + 1, min(source_account_id)
    FROM reached JOIN transfers USING (account_id)
    WHERE payee NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY payee
)
SELECT * FROM reached
