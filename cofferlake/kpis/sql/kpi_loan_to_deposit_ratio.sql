-- Loans over deposits, by place.
-- uses: geo_kpis
SELECT * FROM geo_kpis WHERE kpi_code = 'LOAN_TO_DEPOSIT_RATIO'
