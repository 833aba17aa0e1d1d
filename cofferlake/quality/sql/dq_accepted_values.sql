-- The codes that are not on their list.
-- uses: coded_values
SELECT model, column_name, code AS bad_value, count(*) AS row_count FROM coded_values WHERE NOT is_accepted GROUP BY ALL
