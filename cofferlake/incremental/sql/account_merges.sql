-- The states that each run writes: of those it selects, each account's best placed, if that is valid.
-- uses: account_states, runs
WITH seen AS (
    SELECT run_no, account_states.* FROM runs JOIN account_states ON landed_at < cutoff
), one AS (
    FROM seen WHERE run_no = 1
    QUALIFY place = min(place) OVER (PARTITION BY account_id) AND is_valid
), two AS (
    FROM one UNION ALL
    FROM seen WHERE run_no = 2 AND lchg_time > ifnull((SELECT max(lchg_time) FROM one), '1900-01-01')
    QUALIFY place = min(place) OVER (PARTITION BY account_id) AND is_valid
)
FROM two UNION ALL
FROM seen WHERE run_no = 3 AND lchg_time > ifnull((SELECT max(lchg_time) FROM two), '1900-01-01')
QUALIFY place = min(place) OVER (PARTITION BY account_id) AND is_valid
