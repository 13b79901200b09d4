-- uses: area_cells, clean_observations
SELECT o.indicator_code, o.year, count(*) AS cell_count,
       count(*) FILTER (o.value > p.value) AS raised_count,
       count(*) FILTER (o.value < p.value) AS lowered_count,
       quantile_cont(100 * abs(o.value / nullif(p.value, 0) - 1), 0.5) AS median_percent,
       quantile_cont(100 * abs(o.value / nullif(p.value, 0) - 1), 0.9) AS upper_decile_percent
FROM clean_observations o
JOIN area_cells p
    ON p.area_code = o.area_code::BIGINT AND p.indicator_code = o.indicator_code
   AND p.year = o.year::INTEGER
GROUP BY o.indicator_code, o.year
