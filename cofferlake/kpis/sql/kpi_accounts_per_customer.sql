-- Open accounts per customer who has one.
-- uses: ratio_kpis
SELECT * FROM ratio_kpis WHERE kpi_code = 'ACCOUNTS_PER_CUSTOMER'
