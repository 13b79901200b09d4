SELECT 'area' AS dimension, printf('%02d', area_code) AS member_key, id FROM dim_area
UNION ALL
SELECT 'indicator', indicator_code, id FROM dim_indicator
UNION ALL
SELECT 'year', year::VARCHAR, id FROM dim_year
