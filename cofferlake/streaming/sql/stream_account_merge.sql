-- Each account's best placed valid state.
-- uses: account_states
SELECT * EXCLUDE (landed_at, place, is_valid)
FROM account_states
WHERE is_valid
QUALIFY place = min(place) OVER (PARTITION BY account_id)
