-- The raw customer rows that a purge leaves.
-- uses: due_accounts, remaining_accounts
FROM bank_customer AS raw
ANTI JOIN (SELECT cust_id FROM due_accounts EXCEPT SELECT upper(trim(customer_id, ' ')) FROM remaining_accounts) AS gone
    ON upper(trim(raw.cust_id, ' ')) = gone.cust_id
