-- The CASA ratios outside 0 to 1.
-- uses: kpi_casa_ratio
SELECT grain, grain_value, kpi_value FROM kpi_casa_ratio WHERE kpi_value NOT BETWEEN 0 AND 1
