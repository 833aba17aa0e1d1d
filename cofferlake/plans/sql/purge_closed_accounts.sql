-- Every table before and after a purge.
-- uses: table_sizes
-- with: purged=table_sizes_after_purge
SELECT table_name, table_sizes.row_count AS rows_before, purged.row_count AS rows_after, purged.control_total
FROM table_sizes JOIN purged USING (table_name)
