-- The nine account KPIs.
-- uses: geo_kpis, ratio_kpis
SELECT * FROM geo_kpis UNION ALL SELECT * FROM ratio_kpis
