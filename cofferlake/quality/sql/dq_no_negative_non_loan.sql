-- The delivered account states that are overdrawn without being loans.
-- uses: account_rows
SELECT account_id, schm_type, account_balance, lchg_time FROM account_rows WHERE NOT is_valid
