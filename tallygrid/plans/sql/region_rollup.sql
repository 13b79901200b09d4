-- uses: area_cells, stored_areas
SELECT indicator_code, year,
       CASE grouping(region_code, area_type) WHEN 0 THEN 'area_type' WHEN 1 THEN 'region' ELSE 'all'
       END AS rollup_level,
       region_code, area_type, count(*) AS cell_count, avg(value) AS mean_value,
       median(value) AS median_value, min(value) AS min_value, max(value) AS max_value
FROM area_cells JOIN stored_areas USING (area_code)
GROUP BY indicator_code, year, ROLLUP (region_code, area_type)
