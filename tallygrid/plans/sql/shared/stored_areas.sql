SELECT *
FROM dim_area
WHERE area_code IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY area_code)
