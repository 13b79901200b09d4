-- uses: area_cells, stored_areas
SELECT indicator_code, year,
       count(*) FILTER (income_level_code = 'L') AS low_count,
       count(*) FILTER (income_level_code = 'H') AS high_count,
       median(value) FILTER (income_level_code = 'L') AS low_median,
       median(value) FILTER (income_level_code = 'H') AS high_median,
       high_median / nullif(low_median, 0) AS gap_ratio
FROM area_cells JOIN stored_areas USING (area_code)
WHERE income_level_code IN ('L', 'H')
GROUP BY indicator_code, year
