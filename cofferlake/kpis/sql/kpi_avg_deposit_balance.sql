-- The mean open deposit, by product category.
-- uses: ratio_kpis
SELECT * FROM ratio_kpis WHERE kpi_code = 'AVG_DEPOSIT_BALANCE'
