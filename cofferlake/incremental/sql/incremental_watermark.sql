-- The raw account states that the third run selects.
-- uses: account_merges
SELECT *
FROM bank_account
WHERE lchg_time > ifnull((SELECT max(lchg_time) FROM account_merges WHERE run_no < 3), '1900-01-01')
