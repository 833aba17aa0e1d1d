-- The raw card rows that a purge leaves.
-- uses: due_accounts
FROM bank_card AS raw ANTI JOIN due_accounts AS due ON upper(trim(raw.account_id, ' ')) = due.account_id
