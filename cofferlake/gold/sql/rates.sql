-- The rates, wide enough to multiply any amount by.
SELECT currency_code, rate_to_npr::DECIMAL(20, 6) AS rate FROM fx_rates
