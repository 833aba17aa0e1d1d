-- The branches' deposits against the bank's.
-- uses: kpi_total_deposits
WITH sides AS (
    SELECT ARRAY(SELECT kpi_value FROM kpi_total_deposits WHERE grain = 'OVERALL') AS overall,
           ARRAY(SELECT kpi_value FROM kpi_total_deposits WHERE grain = 'BRANCH') AS branches
)
SELECT len(overall) AS overall_row_count,
       len(branches) AS branch_row_count,
       len(overall || branches) - list_count(overall || branches) AS null_value_count,
       list_sum(branches)::DECIMAL(32, 2) AS branch_total,
       list_max(overall)::DECIMAL(32, 2) AS overall_total,
       (branch_total - overall_total)::DECIMAL(32, 2) AS difference,
       overall_row_count = 1 AND null_value_count = 0
           AND if(branch_row_count = 0, overall_total = 0, abs(difference) <= 0.01) AS passed
FROM sides
