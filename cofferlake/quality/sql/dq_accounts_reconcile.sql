-- The accounts of a full load that the merges never wrote.
-- uses: stg_account, account_merges
SELECT account_id AS missing_account_id FROM stg_account EXCEPT SELECT account_id FROM account_merges
