-- All twelve KPIs under their names: the summary without its three columns of prose.
-- uses: kpi_account, kpi_transactions, kpi_names
SELECT kpi_name, grain, grain_value, kpi_value
FROM kpi_names NATURAL JOIN (FROM kpi_account UNION ALL FROM kpi_transactions)
