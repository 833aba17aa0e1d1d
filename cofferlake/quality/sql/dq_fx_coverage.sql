-- The currencies in use that have no rate.
-- uses: currency_usage
SELECT * FROM currency_usage ANTI JOIN fx_rates USING (currency_code)
