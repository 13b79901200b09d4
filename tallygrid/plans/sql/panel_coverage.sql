-- uses: area_cells, stored_areas
SELECT region_code, indicator_code, year, count(*) AS area_count, count(value) AS reporting_count,
       count(value) / count(*) AS coverage
FROM (
    SELECT *
    FROM (SELECT area_code, region_code FROM stored_areas WHERE area_code <> 0),
         (SELECT DISTINCT indicator_code FROM dim_indicator WHERE indicator_code IS NOT NULL),
         (SELECT DISTINCT year FROM dim_year WHERE year IS NOT NULL)
)
LEFT JOIN area_cells USING (area_code, indicator_code, year)
GROUP BY region_code, indicator_code, year
