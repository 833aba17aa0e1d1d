-- The share of closed accounts, by product category.
-- uses: ratio_kpis
SELECT * FROM ratio_kpis WHERE kpi_code = 'ACCOUNT_CLOSURE_RATE'
