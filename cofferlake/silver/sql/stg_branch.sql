-- Each branch's first record.
-- uses: branch_rows
SELECT * EXCLUDE place, contains(lower(branch_name), 'main') AS is_main_branch
FROM branch_rows
WHERE place = 1 AND branch_id IS NOT NULL
