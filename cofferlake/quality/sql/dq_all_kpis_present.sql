-- The rows of each KPI.
-- uses: kpi_names, named_kpis
SELECT kpi_code, count(grain) AS row_count, row_count > 0 AS passed
FROM kpi_names LEFT JOIN named_kpis USING (kpi_name)
GROUP BY kpi_code
