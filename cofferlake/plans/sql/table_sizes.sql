-- The rows and control totals of the raw tables and of all models built on them.
-- uses: row_count_audit, warehouse_build
FROM row_count_audit UNION ALL BY NAME SELECT model AS table_name, row_count, control_total FROM warehouse_build
