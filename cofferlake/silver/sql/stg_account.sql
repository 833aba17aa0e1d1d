-- Each account's newest state, if it is valid.
-- uses: account_states
SELECT * EXCLUDE (landed_at, place, is_valid) FROM account_states WHERE place = 1 AND is_valid
