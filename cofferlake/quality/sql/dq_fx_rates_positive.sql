-- The rates that are not positive, and their use.
-- uses: currency_usage
SELECT currency_code, rate_to_npr, ifnull(COLUMNS('_count$'), 0)
FROM fx_rates LEFT JOIN currency_usage USING (currency_code)
WHERE NOT rate_to_npr > 0
