-- Every day of 2025 with each account's balance at its end, summed up by month and rounded in whole cents.
-- uses: history_backfill
SELECT account_id, balance_month, days::INT AS days_open,
       ((2 * cents + sign(cents) * days) // (2 * days) * 0.01)::DECIMAL(15, 2) AS avg_balance, min_balance
FROM (
    SELECT account_id, strftime(midnight - INTERVAL 1 DAY, '%Y-%m') AS balance_month, count(*) AS days,
           (100 * sum(account_balance))::HUGEINT AS cents, min(account_balance) AS min_balance
    FROM generate_series(TIMESTAMP '2025-01-02', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) AS day_ends(midnight)
    JOIN history_backfill ON valid_from < midnight AND midnight <= ifnull(valid_to, 'infinity')
    WHERE acct_cls_flg <> 'Y'
    GROUP BY ALL
)
