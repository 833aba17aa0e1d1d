-- Each account's transactions in order, with a running net flow.
-- uses: fct_transactions
SELECT tran_id, account_id, tran_date, signed_amount_npr,
       count(*) OVER so_far AS line_no,
       ifnull(sum(signed_amount_npr) OVER so_far, 0)::DECIMAL(32, 2) AS running_net_npr
FROM fct_transactions
WINDOW so_far AS (PARTITION BY account_id ORDER BY tran_date, created_date, tran_id)
