-- uses: finished_rows, raw_cells, consolidate_panel, load_graded_warehouse
-- uses: load_dim_year, load_dim_area, load_dim_indicator
SELECT 'sheets' AS stage, count(DISTINCT sheet_name) AS item_count FROM finished_rows
UNION ALL SELECT 'wide_rows', count(*) FROM finished_rows
UNION ALL SELECT 'long_rows', count(*) FROM raw_cells
UNION ALL SELECT 'master_area', count(*) FROM master_area
UNION ALL SELECT 'master_income', count(*) FROM master_income
UNION ALL SELECT 'master_indicator', count(*) FROM master_indicator
UNION ALL SELECT 'master_year', count(*) FROM master_year
UNION ALL SELECT 'panel', count(*) FROM consolidate_panel
UNION ALL SELECT 'dim_area', count(*) FROM load_dim_area
UNION ALL SELECT 'dim_indicator', count(*) FROM load_dim_indicator
UNION ALL SELECT 'dim_year', count(*) FROM load_dim_year
UNION ALL SELECT 'fact', count(*) FROM load_graded_warehouse
UNION ALL SELECT 'fact_values', count(value) FROM load_graded_warehouse
UNION ALL SELECT 'fact_grades', count(relative_value) FROM load_graded_warehouse
