-- Each change of balance, joined to the transactions of its period.
-- uses: history_backfill, stg_hist_transactional
WITH changes AS (
    FROM history_backfill
    QUALIFY account_balance IS DISTINCT FROM lag(account_balance) OVER (PARTITION BY account_id ORDER BY valid_from)
), periods AS (
    SELECT account_id, lag(valid_from) OVER by_time AS period_start, valid_from AS period_end, acct_crncy_code,
           lag(account_balance) OVER by_time AS opening_balance, account_balance AS closing_balance
    FROM changes
    WINDOW by_time AS (PARTITION BY account_id ORDER BY valid_from)
    QUALIFY period_start IS NOT NULL
), explained AS (
    SELECT periods.*, count(tran_id) AS txn_count,
           count(*) FILTER (tran_direction = 'OTHER' OR tran_crncy <> acct_crncy_code) AS skipped_count,
           ifnull(sum(tran_amount) FILTER (tran_direction = 'CREDIT' AND tran_crncy = acct_crncy_code), 0)
           - ifnull(sum(tran_amount) FILTER (tran_direction = 'DEBIT' AND tran_crncy = acct_crncy_code), 0) AS net
    FROM periods
    LEFT JOIN stg_hist_transactional AS posting
        ON posting.account_id = periods.account_id AND created_date > period_start AND created_date <= period_end
    GROUP BY ALL
)
SELECT * EXCLUDE net, net::DECIMAL(32, 2) AS net_amount,
       (closing_balance - opening_balance - net)::DECIMAL(32, 2) AS unexplained_amount
FROM explained
