-- uses: current_areas, current_indicators, current_years
SELECT 'area' AS dimension, area_code AS member_key, row_no FROM current_areas
UNION ALL
SELECT 'indicator', indicator_code, row_no FROM current_indicators
UNION ALL
SELECT 'year', year::VARCHAR, row_no FROM current_years
