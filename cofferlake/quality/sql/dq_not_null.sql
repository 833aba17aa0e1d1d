-- The nulls and blanks of each column, for raw tables that have rows.
-- uses: raw_values
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count
FROM raw_values
GROUP BY ALL
