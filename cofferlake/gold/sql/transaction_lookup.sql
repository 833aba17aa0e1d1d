-- One transaction.
-- uses: fct_transactions
SELECT tran_id, account_id, tran_amount, tran_direction, tran_amount_npr, signed_amount_npr
FROM fct_transactions
WHERE tran_id = 'TX0000000000001'
