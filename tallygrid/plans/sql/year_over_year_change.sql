-- uses: area_cells
SELECT c.area_code, c.indicator_code, c.year, c.value, p.value AS previous_value,
       c.value - p.value AS value_change,
       100 * (c.value - p.value) / nullif(abs(p.value), 0) AS growth_percent
FROM area_cells c
LEFT JOIN area_cells p
    ON p.area_code = c.area_code AND p.indicator_code = c.indicator_code
   AND p.year = c.year::BIGINT - 1
