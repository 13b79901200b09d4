-- uses: area_cells, latest_rows
SELECT c.area_code, indicator_code, year, c.value, country.value AS aggregate_value,
       c.value - country.value AS gap, c.value / nullif(country.value, 0) AS ratio
FROM area_cells c
LEFT JOIN (SELECT * FROM latest_rows WHERE area_code = 0) country USING (indicator_code, year)
