-- The share of deposits in current and savings accounts, by place.
-- uses: geo_kpis
SELECT * FROM geo_kpis WHERE kpi_code = 'CASA_RATIO'
