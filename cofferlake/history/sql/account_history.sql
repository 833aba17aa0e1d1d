-- One account's versions.
-- uses: snapshot_scd2
SELECT account_id, (rank() OVER (ORDER BY valid_from))::INT AS version_no, account_balance, valid_from, valid_to
FROM snapshot_scd2
WHERE account_id = 'AC00000001'
