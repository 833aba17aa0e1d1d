-- The cleaned keys that several raw rows have.
-- uses: raw_values
SELECT table_name,
       trim(if(column_name = 'card_number', cell, upper(cell)), ' ') AS key_value,
       count(*) AS row_count,
       count(DISTINCT cell) AS spellings
FROM raw_values
WHERE is_key AND key_value <> ''
GROUP BY ALL
HAVING row_count > 1
