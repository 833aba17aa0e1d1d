-- The five KPIs of each place, under the most specific name that it has.
-- uses: kpi_geo_rollup
SELECT unnest(['CASA_RATIO', 'TOTAL_DEPOSITS', 'LOAN_PORTFOLIO', 'LOAN_TO_DEPOSIT_RATIO', 'ACTIVE_ACCOUNTS'])
           AS kpi_code,
       if(branch_name IS NULL, if(province IS NULL, 'OVERALL', 'PROVINCE'), 'BRANCH') AS grain,
       CASE grain WHEN 'BRANCH' THEN branch_name WHEN 'PROVINCE' THEN province ELSE 'ALL' END AS grain_value,
       unnest([casa_ratio, total_deposits, loan_npr, loan_to_deposit_ratio, active_accounts])::DECIMAL(28, 4)
           AS kpi_value
FROM kpi_geo_rollup
