-- uses: area_cells, latest_rows
SELECT indicator_code, year, country.unit, country.value AS reported_value,
       count(c.value) AS area_count,
       if(country.unit = 'Count', sum(c.value), avg(c.value)) AS derived_value,
       derived_value / nullif(country.value, 0) AS ratio
FROM latest_rows country LEFT JOIN area_cells c USING (indicator_code, year)
WHERE country.area_code = 0 AND country.value IS NOT NULL
GROUP BY indicator_code, year, country.unit, country.value
