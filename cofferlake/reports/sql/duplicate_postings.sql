-- The payments that follow an equal one within five minutes.
-- uses: stg_hist_transactional
SELECT tran_id, lag(tran_id) OVER same_payment AS previous_tran_id, account_id, tran_amount, created_date
FROM stg_hist_transactional
WHERE tran_amount > 0
WINDOW same_payment AS (
    PARTITION BY account_id, tran_amount, tran_crncy, tran_particular ORDER BY created_date, tran_id
)
QUALIFY created_date <= lag(created_date) OVER same_payment + INTERVAL 5 MINUTE
