-- Open accounts, by place.
-- uses: geo_kpis
SELECT * FROM geo_kpis WHERE kpi_code = 'ACTIVE_ACCOUNTS'
